-- uses: known_betas, sector_volatility
SELECT date, rolling_beta, symbol
FROM known_betas
WHERE date >= (SELECT max(date) - 730 FROM sector_volatility)
