-- uses: stream_bar_upsert, daily_bars
SELECT fresh.* EXCLUDE (row_id, deliveries),
       CASE WHEN stored.symbol IS NULL THEN 'inserted'
            WHEN (fresh.open, fresh.high, fresh.low, fresh.close, fresh.volume) IS DISTINCT FROM
                 (stored.open, stored.high, stored.low, stored.close, stored.volume) THEN 'updated'
            ELSE 'unchanged'
       END AS action
FROM stream_bar_upsert fresh
LEFT JOIN daily_bars stored ON stored.symbol = fresh.symbol AND stored.date = fresh.date
UNION ALL
SELECT *, 'kept' FROM daily_bars ANTI JOIN stream_bar_upsert USING (symbol, date)
