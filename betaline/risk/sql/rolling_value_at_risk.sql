-- uses: daily_returns
SELECT symbol, date, daily_return, -history[5] AS value_at_risk,
       -list_avg(history[:5]) AS expected_shortfall, daily_return < history[5] AS breached
FROM (
    SELECT *, list_sort(list(daily_return) OVER earlier) AS history
    FROM daily_returns
    WHERE daily_return IS NOT NULL
    WINDOW earlier AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
)
WHERE len(history) = 100
