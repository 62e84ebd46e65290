-- uses: risk_reward_scatter, daily_bars
WITH outcomes AS (
    SELECT symbol, date, close, lead(close, 30) OVER (PARTITION BY symbol ORDER BY date) AS later,
           (later - close) / close * 100 AS return_pct
    FROM daily_bars
)
SELECT year(date)::INT AS year, investment_type, count(*) AS observations,
       avg(return_pct) AS mean_return_pct, median(return_pct) AS median_return_pct,
       avg((later > close)::INT) AS hit_rate
FROM risk_reward_scatter JOIN outcomes USING (symbol, date)
WHERE close > 0 AND later > 0
GROUP BY 1, 2
