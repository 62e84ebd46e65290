-- uses: valid_trades, daily_bars
SELECT symbol, date, count(*) AS trades, last(price ORDER BY traded_at, trade_id) AS last_price,
       count(bar.symbol) > 0 AS has_bar, close AS bar_close,
       (last_price - close) / nullif(close, 0) * 100 AS close_gap_pct,
       count(*) FILTER (price < low OR price > high) AS outside_range
FROM (SELECT *, traded_at::DATE AS date FROM valid_trades)
LEFT JOIN daily_bars bar USING (symbol, date)
GROUP BY symbol, date, close
