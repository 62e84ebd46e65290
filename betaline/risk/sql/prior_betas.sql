-- uses: sector_volatility, complete_pairs
SELECT symbol, date, s, m, prior_beta
FROM complete_pairs
JOIN (
    SELECT symbol, date, lag(rolling_beta) OVER fund AS prior_beta
    FROM sector_volatility
    WINDOW fund AS (PARTITION BY symbol ORDER BY date)
    QUALIFY row_number() OVER fund > 91 AND prior_beta IS NOT NULL
) USING (symbol, date)
