-- uses: sector_betas
WITH shares AS (
    SELECT date, weighted_impact / sum(weighted_impact) OVER (PARTITION BY date) AS of_impact,
           approx_weight_pct / sum(approx_weight_pct) OVER (PARTITION BY date) AS of_weight
    FROM sector_betas
    WHERE weighted_impact > 0 AND approx_weight_pct > 0
)
SELECT date, count(*) AS symbols, 1 / sum(of_impact ** 2) AS effective_by_impact,
       1 / sum(of_weight ** 2) AS effective_by_weight,
       list_sum(max(of_impact, 3)) AS top3_impact_share
FROM shares
GROUP BY date
