-- uses: valid_trades
WITH traded AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, traded_at) AS traded_in,
           first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high,
           min(price) AS low, last(price ORDER BY traded_at, trade_id) AS close,
           sum(shares)::BIGINT AS volume, count(*) AS trades, weighted_avg(price, shares) AS vwap
    FROM valid_trades
    GROUP BY 1, 2
), grid AS (
    SELECT symbol,
           unnest(generate_series(min(traded_in), max(traded_in), INTERVAL 5 MINUTE)) AS bar_start
    FROM traded
    GROUP BY symbol, traded_in::DATE
)
SELECT grid.symbol, bar_start, if(bar_start = traded_in, COLUMNS('open|high|low'), close), close,
       if(bar_start = traded_in, COLUMNS('volume|trades'), 0),
       if(bar_start = traded_in, vwap, NULL) AS vwap
FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND bar_start >= traded_in
