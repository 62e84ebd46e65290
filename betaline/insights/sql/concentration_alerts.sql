-- uses: known_betas
WITH gauged AS (
    SELECT symbol, date, avg(rolling_beta) OVER (PARTITION BY date) AS mean_beta,
           rolling_beta / mean_beta AS ratio,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS age
    FROM known_betas
), hot AS (
    SELECT *, age - row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS episode
    FROM gauged
    WHERE mean_beta > 0 AND ratio > 1.2
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS sessions,
       max(ratio) AS peak_ratio, episode = 0 AS is_open
FROM hot
GROUP BY symbol, episode
