-- uses: complete_pairs
WITH windows AS (
    SELECT symbol, date, avg(s) OVER recent AS mean_s, avg(m) OVER recent AS mean_m,
           stddev_samp(s) OVER recent * sqrt(252) AS volatility,
           min(m) OVER recent < max(m) OVER recent AND min(s) OVER recent < max(s) OVER recent
               AS both_vary,
           if(both_vary, regr_slope(s, m) OVER recent, 0) AS beta,
           if(both_vary, corr(s, m) OVER recent, NULL) AS correlation
    FROM complete_pairs
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 90 PRECEDING)
    QUALIFY count(*) OVER recent = 91
)
SELECT symbol, date, volatility, correlation, (mean_s - beta * mean_m) * 252 AS alpha,
       volatility * sqrt(greatest(1 - ifnull(correlation, 0) ** 2, 0)) AS own_volatility,
       correlation ** 2 AS market_share
FROM windows
