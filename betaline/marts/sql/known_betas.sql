-- uses: sector_volatility
SELECT * FROM sector_volatility WHERE rolling_beta IS NOT NULL
