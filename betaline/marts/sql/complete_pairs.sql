-- uses: benchmark_pairs
SELECT symbol, date, fund_return AS s, market_return AS m
FROM benchmark_pairs
WHERE fund_return IS NOT NULL AND market_return IS NOT NULL
