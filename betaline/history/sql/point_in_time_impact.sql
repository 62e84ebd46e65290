-- uses: sector_volatility, weight_history
SELECT betas.symbol, date, version, held.sector_name, approx_weight_pct, rolling_beta,
       rolling_beta * approx_weight_pct / 100 AS weighted_impact
FROM sector_volatility betas
LEFT JOIN weight_history held
       ON held.symbol = betas.symbol AND valid_from <= date AND (is_current OR valid_to > date)
