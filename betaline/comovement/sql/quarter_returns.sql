-- uses: daily_returns
WITH sessions AS (
    SELECT date, date_trunc('quarter', date)::DATE AS quarter_start,
           count(*) OVER (PARTITION BY quarter_start) AS sessions
    FROM daily_returns
    WHERE symbol = 'SPY' AND daily_return IS NOT NULL
)
SELECT quarter_start, symbol, date, daily_return
FROM daily_returns JOIN sessions USING (date)
WHERE symbol <> 'SPY' AND sessions >= 40
WINDOW fund AS (PARTITION BY symbol, quarter_start)
QUALIFY count(daily_return) OVER fund = sessions
    AND min(daily_return) OVER fund < max(daily_return) OVER fund
