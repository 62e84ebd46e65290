-- uses: known_betas
SELECT * REPLACE (ifnull(sector_name, 'Unclassified') AS sector_name)
FROM known_betas LEFT JOIN (SELECT symbol, approx_weight_pct FROM sector_metadata) USING (symbol)
