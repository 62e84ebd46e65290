-- uses: sector_volatility, known_readings
SELECT symbol, date, rolling_beta, short_rate, fuel_index, price_index
FROM sector_volatility JOIN known_readings USING (date)
