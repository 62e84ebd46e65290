-- uses: frames_to_bars
WITH tries AS (
    SELECT *, attempt <= 3 AND delivered IS NOT NULL AS is_good
    FROM download_frames
    LEFT JOIN (SELECT download_id, count(*) AS delivered FROM frames_to_bars GROUP BY ALL)
        USING (download_id)
    WHERE symbol IS NOT NULL
)
SELECT upper(symbol) AS symbol, run_date, count(*) AS attempts, count(error) AS errors,
       first(download_id ORDER BY attempt, download_id) FILTER (is_good) AS used_download_id,
       ifnull(first(delivered ORDER BY attempt, download_id) FILTER (is_good), 0) AS bars,
       if(bool_or(is_good), 'loaded', 'skipped') AS status
FROM tries
GROUP BY 1, 2
