SELECT upper(symbol) AS symbol, effective_date, ifnull(is_deleted, false) AS is_deleted,
       sector_name, approx_weight_pct
FROM metadata_changes
WHERE symbol IS NOT NULL AND effective_date IS NOT NULL
QUALIFY change_id = max(change_id) OVER (PARTITION BY upper(symbol), effective_date)
