-- uses: split_adjusted_bars
SELECT symbol, date, close, lag(date) OVER fund AS previous_date,
       lag(close) OVER fund AS previous_close
FROM split_adjusted_bars
WHERE close > 0
WINDOW fund AS (PARTITION BY symbol ORDER BY date)
QUALIFY previous_date IS NOT NULL
