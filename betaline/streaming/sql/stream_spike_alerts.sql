-- uses: valid_trades
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, traded_at) - to_minutes(back) AS window_start,
       min(price) AS low, max(price) AS high, count(*) AS trades,
       (high - low) / low * 100 AS range_pct
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM valid_trades)
GROUP BY 1, 2
HAVING range_pct > 3
