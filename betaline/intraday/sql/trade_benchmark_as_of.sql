-- uses: valid_trades
WITH quotes AS (
    SELECT traded_at AS benchmark_at, arg_max(price, trade_id) AS benchmark_price
    FROM valid_trades
    WHERE symbol = 'SPY'
    GROUP BY traded_at
)
SELECT trade_id, symbol, traded_at, price, benchmark_at, benchmark_price
FROM valid_trades
ASOF LEFT JOIN quotes ON traded_at::DATE = benchmark_at::DATE AND traded_at >= benchmark_at
WHERE symbol <> 'SPY'
