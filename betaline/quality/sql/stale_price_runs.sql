-- uses: daily_bars
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars, close
FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, close ORDER BY date) AS run
    FROM daily_bars
)
WHERE close IS NOT NULL
GROUP BY symbol, close, run
HAVING bars >= 5
