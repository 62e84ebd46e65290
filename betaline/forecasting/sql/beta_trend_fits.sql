-- uses: beta_training_set
SELECT symbol, count(*) AS training_rows, max(date) AS last_date,
       regr_intercept(rolling_beta, i) AS intercept, regr_slope(rolling_beta, i) AS slope,
       (regr_syy(rolling_beta, i) - slope * regr_sxy(rolling_beta, i)) / (training_rows - 2)
           AS residual_variance
FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM beta_training_set)
GROUP BY symbol
HAVING training_rows >= 3
