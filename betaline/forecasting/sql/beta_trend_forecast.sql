-- uses: beta_training_set
WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS i FROM beta_training_set
), lines AS (
    SELECT symbol, count(*) AS n, max(date) AS last_date, regr_sxx(rolling_beta, i) AS spread,
           regr_intercept(rolling_beta, i) AS a, regr_slope(rolling_beta, i) AS b
    FROM points
    GROUP BY symbol
    HAVING n >= 3
), errors AS (
    SELECT symbol, sum((rolling_beta - a - b * i) ** 2) AS error
    FROM points JOIN lines USING (symbol)
    GROUP BY symbol
), steps AS (
    SELECT *, a + b * (n + step) AS forecast,
           1.959964 * sqrt(error / (n - 2) * (1 + 1 / n + (n + step - (n + 1) / 2) ** 2 / spread))
               AS margin
    FROM (SELECT *, unnest(range(1, 31))::INT AS step FROM lines JOIN errors USING (symbol))
)
SELECT symbol, step, last_date + step AS date, forecast, forecast - margin AS lower_bound,
       forecast + margin AS upper_bound, n AS training_rows
FROM steps
