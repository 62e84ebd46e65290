-- uses: daily_bars
SELECT today.symbol, today.date, today.close, earlier.close AS previous_close
FROM daily_bars today
ASOF JOIN daily_bars earlier ON today.symbol = earlier.symbol AND today.date > earlier.date
WHERE earlier.close IS NOT NULL
