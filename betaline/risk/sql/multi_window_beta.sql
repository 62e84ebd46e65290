-- uses: complete_pairs
WITH betas AS (
    SELECT symbol, date, lookback,
           CASE WHEN count(*) OVER recent <= lookback THEN NULL
                WHEN min(m) OVER recent = max(m) OVER recent THEN 0
                ELSE regr_slope(s, m) OVER recent
           END AS beta
    FROM (SELECT *, unnest([30, 90, 250]) AS lookback FROM complete_pairs)
    WINDOW recent AS (PARTITION BY symbol, lookback ORDER BY date ROWS lookback PRECEDING)
)
SELECT symbol, date, max(beta) FILTER (lookback = 30) AS beta_30,
       max(beta) FILTER (lookback = 90) AS beta_90, max(beta) FILTER (lookback = 250) AS beta_250
FROM betas
GROUP BY ALL
