-- uses: sector_volatility
SELECT date,
       -- DuckDB adds up equal windows in different orders, so they tie only once rounded.
       row_number() OVER (PARTITION BY date ORDER BY round(weighted_impact, 11) DESC, symbol)::INT
           AS place,
       symbol, sector_name, rolling_beta, weighted_impact,
       weighted_impact / nullif(sum(weighted_impact) OVER (PARTITION BY date), 0) AS impact_share
FROM sector_volatility
WHERE weighted_impact IS NOT NULL
QUALIFY place <= 5
