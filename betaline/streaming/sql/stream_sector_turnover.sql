-- uses: valid_trades
SELECT if(symbol = 'SPY', 'S&P 500 Benchmark', ifnull(sector_name, 'Unclassified')) AS sector_name,
       time_bucket(INTERVAL 30 MINUTE, traded_at) AS window_start, count(*) AS trades,
       count(DISTINCT symbol) AS symbols, sum(shares)::BIGINT AS shares,
       sum(price * shares) AS turnover
FROM valid_trades LEFT JOIN sector_metadata USING (symbol)
GROUP BY 1, 2
