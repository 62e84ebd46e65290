-- uses: accepted_rows, symbol_universe
SELECT symbol, date, open, close, low, high, volume
FROM accepted_rows SEMI JOIN symbol_universe USING (symbol)
WHERE row_id IN (SELECT min(row_id) FROM accepted_rows GROUP BY symbol, date)
QUALIFY rank() OVER (PARTITION BY symbol ORDER BY date DESC) <= 2200
