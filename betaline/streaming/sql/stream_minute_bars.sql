-- uses: valid_trades
SELECT symbol, date_trunc('minute', traded_at) AS bar_start,
       first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close, sum(shares)::BIGINT AS volume,
       count(*) AS trades
FROM valid_trades
WHERE received_at <= traded_at + INTERVAL 10 MINUTE
GROUP BY 1, 2
