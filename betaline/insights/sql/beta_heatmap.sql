-- uses: sector_betas
WITH cells AS (
    SELECT sector_name, date_trunc('month', date)::DATE AS month_start,
           count(DISTINCT symbol) AS symbols, avg(rolling_beta) AS mean_beta
    FROM sector_betas
    GROUP BY 1, 2
)
SELECT cells.*,
       rank() OVER (PARTITION BY cells.month_start ORDER BY cells.mean_beta DESC)::INT AS beta_rank,
       cells.mean_beta - earlier.mean_beta AS beta_change
FROM cells
LEFT JOIN cells earlier ON earlier.sector_name = cells.sector_name
                       AND earlier.month_start + INTERVAL 1 MONTH = cells.month_start
