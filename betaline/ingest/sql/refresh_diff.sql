-- uses: ingest_full_refresh, daily_bars
WITH sides AS (
    SELECT symbol, date, fresh, stored
    FROM (SELECT symbol, date, (open, high, low, close, volume) AS fresh FROM ingest_full_refresh)
    FULL JOIN (SELECT symbol, date, (open, high, low, close, volume) AS stored FROM daily_bars)
        USING (symbol, date)
)
SELECT symbol, count(*) - count(stored) AS added, count(*) - count(fresh) AS removed,
       count(*) FILTER (fresh IS DISTINCT FROM stored) - added - removed AS changed,
       count(*) FILTER (fresh IS NOT DISTINCT FROM stored) AS unchanged,
       min(date) FILTER (fresh IS DISTINCT FROM stored) AS first_difference
FROM sides
GROUP BY symbol
