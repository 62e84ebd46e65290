-- uses: risk_reward_scatter
WITH moves AS (
    SELECT symbol, year(date)::INT AS year, investment_type AS to_type,
           lag(investment_type) OVER (PARTITION BY symbol ORDER BY date) AS from_type
    FROM risk_reward_scatter
    WHERE symbol <> 'SPY'
)
SELECT year, from_type, to_type, count(*) AS transitions, count(DISTINCT symbol) AS symbols,
       count(*) / sum(count(*)) OVER (PARTITION BY year, from_type) AS probability
FROM moves
WHERE from_type IS NOT NULL
GROUP BY year, from_type, to_type
