SELECT DISTINCT ON (symbol, date) *
FROM (
    SELECT upper(symbol) AS symbol, date,
           if(isfinite(open), open, NULL) AS open, if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low, if(isfinite(close), close, NULL) AS close, volume
    FROM market_data
    WHERE symbol IS NOT NULL AND date IS NOT NULL
)
ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC
