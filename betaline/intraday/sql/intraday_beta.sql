-- uses: intraday_bars
WITH returns AS (
    SELECT symbol, bar_start, bar_start::DATE AS date,
           lag(close) OVER (PARTITION BY symbol, date ORDER BY bar_start) AS previous,
           (close - previous) / previous AS s
    FROM intraday_bars
    QUALIFY previous IS NOT NULL
)
SELECT symbol, date, count(*) AS intervals, sqrt(sum(s * s)) AS realised_volatility,
       ifnull(sum(m * s) / nullif(sum(m * m), 0), 0) AS realised_beta
FROM returns JOIN (SELECT bar_start, s AS m FROM returns WHERE symbol = 'SPY') USING (bar_start)
WHERE symbol <> 'SPY'
GROUP BY symbol, date
