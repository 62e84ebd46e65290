-- uses: known_betas
WITH points AS (
    SELECT symbol, date, rolling_beta, row_number() OVER fund AS i,
           lead(rolling_beta, 30) OVER fund AS target,
           date = max(date) OVER (PARTITION BY symbol, last_day(date)) AS ends_month
    FROM known_betas
    WINDOW fund AS (PARTITION BY symbol ORDER BY date)
), origins AS (
    SELECT symbol, date AS origin, rolling_beta AS naive, i + 30 AS target_row, target,
           unnest([90, 365, 730]) AS window_days
    FROM points
    WHERE ends_month AND target IS NOT NULL
), fits AS (
    SELECT symbol, window_days, naive, origins.target,
           regr_intercept(rolling_beta, i) + regr_slope(rolling_beta, i) * target_row AS trend
    FROM origins JOIN points USING (symbol)
    WHERE date BETWEEN origin - window_days AND origin
    GROUP BY symbol, window_days, naive, origins.target, target_row
    HAVING count(*) >= 3
)
SELECT symbol, window_days, count(*) AS origins, avg(abs(trend - target)) AS trend_mae,
       avg(abs(naive - target)) AS naive_mae
FROM fits
GROUP BY ALL
