-- uses: accepted_rows
SELECT DISTINCT ON (symbol, date) symbol, date, open, high, low, close, volume, row_id,
       count(*) OVER (PARTITION BY symbol, date) AS deliveries
FROM accepted_rows
ORDER BY fetched_at DESC, row_id DESC
