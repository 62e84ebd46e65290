-- uses: daily_changes
WITH states AS (
    SELECT *, if(isfinite(approx_weight_pct), approx_weight_pct, NULL) AS weight FROM daily_changes
), spans AS (
    SELECT *, (SELECT min(effective_date) FROM states
               WHERE symbol = held.symbol AND effective_date > held.effective_date
                 AND (is_deleted OR sector_name IS DISTINCT FROM held.sector_name
                      OR weight IS DISTINCT FROM held.weight)) AS valid_to
    FROM states held
    WHERE NOT is_deleted
)
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY valid_to)::INT AS version,
       sector_name, weight AS approx_weight_pct, min(effective_date) AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM spans
GROUP BY symbol, sector_name, weight, valid_to
