-- uses: readable_frames
SELECT download_id, upper(symbol) AS symbol, run_date, attempt,
       CASE WHEN payload IS NULL THEN 'no_payload'
            WHEN json_type(if(json_valid(payload), payload, NULL)) = 'OBJECT' THEN 'wrong_shape'
            ELSE 'not_a_json_object'
       END AS problem,
       strlen(payload)::INT AS payload_bytes
FROM download_frames ANTI JOIN readable_frames USING (download_id)
