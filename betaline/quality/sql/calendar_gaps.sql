-- uses: daily_bars
WITH sessions AS (
    SELECT date, row_number() OVER (ORDER BY date) AS session FROM daily_bars WHERE symbol = 'SPY'
), expected AS (
    SELECT symbol, date, session
    FROM (SELECT symbol, min(date) AS listed, max(date) AS ended FROM daily_bars GROUP BY symbol)
    JOIN sessions ON date BETWEEN listed AND ended
), missing AS (
    SELECT symbol, date, session - row_number() OVER (PARTITION BY symbol ORDER BY date) AS gap
    FROM expected ANTI JOIN daily_bars USING (symbol, date)
)
SELECT symbol, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_sessions
FROM missing
GROUP BY symbol, gap
