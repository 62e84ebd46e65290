-- uses: parsed_feed
WITH deliveries AS (
    SELECT *, reject_reason IS NULL AND row_number() OVER bar > 1 AS is_repeat,
           close IS DISTINCT FROM lag(close) OVER bar AS differs
    FROM parsed_feed
    WINDOW bar AS (PARTITION BY symbol, date ORDER BY fetched_at, row_id)
)
SELECT fetched_at::DATE AS fetch_date, count(*) AS received, count(reject_reason) AS rejected,
       count(*) FILTER (reject_reason IS NULL AND close IS NULL) AS null_closes,
       count(*) FILTER (is_repeat) AS repeats,
       count(*) FILTER (is_repeat AND differs) AS corrections
FROM deliveries
GROUP BY 1
