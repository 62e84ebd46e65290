-- uses: readable_frames
WITH headers AS (
    SELECT download_id, unnest(headers)[1] AS field, generate_subscripts(headers, 1) AS place,
           unnest(headers)[2] IS NOT DISTINCT FROM symbol AS is_named
    FROM readable_frames
), counted AS (
    SELECT download_id, field, min(place) AS place
    FROM (SELECT * FROM headers QUALIFY is_named = max(is_named) OVER (PARTITION BY download_id))
    GROUP BY ALL
), entries AS (
    SELECT download_id, symbol, generate_subscripts(dates, 1) AS entry, unnest(lines) AS line,
           try_cast(regexp_extract(unnest(dates), '^[\s\v]*(\d{4}-\d\d-\d\d)', 1) AS DATE) AS date
    FROM readable_frames
    WHERE symbol IS NOT NULL
), cells AS (
    SELECT download_id, symbol, date, field,
           regexp_extract(line[place],
                          '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS cell,
           if(isfinite(try_cast(cell AS DOUBLE)), try_cast(cell AS DOUBLE), NULL) AS price
    FROM (SELECT DISTINCT ON (download_id, date) * FROM entries WHERE year(date) > 0 ORDER BY entry)
    LEFT JOIN counted USING (download_id)
)
SELECT download_id, symbol, date,
       max(price) FILTER (field = 'Open') AS open, max(price) FILTER (field = 'High') AS high,
       max(price) FILTER (field = 'Low') AS low, max(price) FILTER (field = 'Close') AS close,
       max(try_cast(cell AS BIGINT)) FILTER (field = 'Volume') AS volume
FROM cells
GROUP BY ALL
