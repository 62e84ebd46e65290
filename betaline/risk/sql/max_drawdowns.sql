-- uses: daily_bars
WITH falls AS (
    SELECT symbol, date, close, max(close) OVER (PARTITION BY symbol ORDER BY date) AS peak,
           1 - close / peak AS drawdown
    FROM daily_bars
    WHERE close > 0
), troughs AS (
    SELECT DISTINCT ON (symbol) symbol, drawdown AS max_drawdown, peak AS lost_peak,
           if(drawdown > 0, date, NULL) AS trough_date
    FROM falls
    ORDER BY drawdown DESC, date
)
SELECT symbol, max_drawdown,
       max(date) FILTER (date <= trough_date AND close = lost_peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND close >= lost_peak) AS recovery_date
FROM troughs JOIN falls USING (symbol)
GROUP BY ALL
