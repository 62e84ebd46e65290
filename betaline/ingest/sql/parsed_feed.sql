WITH texts AS (
    SELECT row_id, fetched_at,
           regexp_replace(COLUMNS(* EXCLUDE (row_id, fetched_at)), '^[\s\v]+|[\s\v]+$', '', 'g')
    FROM bar_feed
), readable AS (
    SELECT row_id, fetched_at, nullif(upper(symbol), '') AS symbol,
           try_cast(regexp_extract(date, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
           regexp_extract(COLUMNS('open|high|low|close|volume'),
                          '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
    FROM texts
), typed AS (
    SELECT row_id, fetched_at, symbol, if(year(date) > 0, date, NULL) AS date,
           try_cast(COLUMNS('open|high|low|close') AS DOUBLE), try_cast(volume AS BIGINT) AS volume
    FROM readable
)
SELECT row_id, fetched_at, symbol, date,
       if(isfinite(COLUMNS('open|high|low|close')), COLUMNS('open|high|low|close'), NULL), volume,
       CASE WHEN symbol IS NULL THEN 'no_symbol' WHEN date IS NULL THEN 'bad_date' END
           AS reject_reason
FROM typed
