-- uses: valid_trades
WITH moves AS (
    SELECT symbol, time_bucket(INTERVAL 30 MINUTE, traded_at) AS window_start,
           last(price ORDER BY traded_at, trade_id) / first(price ORDER BY traded_at, trade_id)
               AS growth
    FROM valid_trades
    GROUP BY 1, 2
)
SELECT fund.symbol, window_start, fund.growth AS fund_growth, market.growth AS market_growth,
       fund.growth / market.growth AS relative_growth
FROM moves fund JOIN moves market USING (window_start)
WHERE fund.symbol <> 'SPY' AND market.symbol = 'SPY'
