SELECT DISTINCT ON (run_date, symbol, date) *
FROM (
    SELECT run_date, replace(series, '"', '') AS symbol, ts::DATE AS date,
           if(isfinite(COLUMNS('forecast|bound')), COLUMNS('forecast|bound'), NULL)
    FROM forecast_feed
    WHERE series IS NOT NULL AND ts IS NOT NULL
)
ORDER BY forecast DESC, lower_bound DESC, upper_bound DESC
