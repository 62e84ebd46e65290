-- uses: accepted_rows
SELECT grouping(symbol) = 1 AS is_total, symbol, count(*) AS total_rows,
       count(DISTINCT (symbol, date)) AS distinct_pairs,
       count(*) - count(close) AS null_closes, count(*) - count(volume) AS null_volumes,
       min(date) AS first_date, max(date) AS last_date
FROM accepted_rows
GROUP BY ROLLUP (symbol)
