-- uses: known_betas
SELECT symbol, max(date) AS seam, arg_max(rolling_beta, date) AS last_beta,
       any_value(sector_name) AS sector_name
FROM known_betas
GROUP BY symbol
