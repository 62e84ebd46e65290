-- uses: market_regime
WITH days AS (
    SELECT *, if(sentiment_spread > 0, 'offensive', 'defensive') AS regime,
           row_number() OVER (ORDER BY date DESC)
               - row_number() OVER (PARTITION BY regime ORDER BY date DESC) AS spell
    FROM market_regime
    WHERE sentiment_spread IS NOT NULL
)
SELECT min(date) AS start_date, max(date) AS end_date, regime, count(*) AS sessions,
       avg(sentiment_spread) AS mean_spread, max(tech_bubble_ratio) AS max_bubble_ratio,
       spell = 0 AS is_current
FROM days
GROUP BY regime, spell
