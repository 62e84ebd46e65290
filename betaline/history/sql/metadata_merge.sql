-- uses: daily_changes
WITH final AS (
    SELECT DISTINCT ON (symbol) *
    FROM daily_changes
    WHERE effective_date <= DATE '2025-06-20'
    ORDER BY effective_date DESC
)
SELECT *, 'kept' AS action FROM sector_metadata ANTI JOIN final USING (symbol)
UNION ALL
SELECT symbol, sector_name, approx_weight_pct,
       if(symbol IN (SELECT symbol FROM sector_metadata), 'updated', 'inserted')
FROM final
WHERE NOT is_deleted
