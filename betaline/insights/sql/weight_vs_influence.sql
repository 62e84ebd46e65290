-- uses: sector_betas
SELECT *, impact * 100 / nullif(weight_pct, 0) AS sector_beta,
       weight_pct / nullif(sum(weight_pct) OVER (PARTITION BY date), 0) AS weight_share,
       impact / nullif(sum(impact) OVER (PARTITION BY date), 0) AS impact_share
FROM (
    SELECT date, sector_name, sum(approx_weight_pct) AS weight_pct, sum(weighted_impact) AS impact
    FROM sector_betas
    WHERE weighted_impact IS NOT NULL
    GROUP BY ALL
)
