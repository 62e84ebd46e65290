SELECT DISTINCT * REPLACE (upper(symbol) AS symbol)
FROM intraday_trades
WHERE symbol IS NOT NULL AND traded_at IS NOT NULL AND isfinite(price) AND price > 0 AND shares > 0
