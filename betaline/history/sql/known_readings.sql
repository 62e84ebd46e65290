-- uses: daily_bars
WITH known AS (
    SELECT DISTINCT ON (date, indicator) date, indicator, reading
    FROM (SELECT date FROM daily_bars WHERE symbol = 'SPY')
    LEFT JOIN macro_releases ON released_on <= date AND isfinite(reading)
    ORDER BY period_end DESC, released_on DESC, reading DESC
)
SELECT date, max(reading) FILTER (indicator = 'short_rate') AS short_rate,
       max(reading) FILTER (indicator = 'fuel_index') AS fuel_index,
       max(reading) FILTER (indicator = 'price_index') AS price_index
FROM known
GROUP BY date
