-- uses: accepted_rows, symbol_universe
WITH delivered AS (
    SELECT symbol, count(DISTINCT date) AS bars, max(date) AS last_date
    FROM accepted_rows
    GROUP BY symbol
), compared AS (
    SELECT *, (SELECT count(DISTINCT date) FROM accepted_rows
               WHERE symbol = 'SPY' AND date > last_date) AS sessions_behind
    FROM delivered
)
SELECT symbol, ifnull(bars, 0) AS bars, last_date, sessions_behind,
       if(last_date IS NULL, 'missing', if(sessions_behind > 0, 'stale', 'current')) AS status
FROM symbol_universe LEFT JOIN compared USING (symbol)
