-- uses: complete_pairs
SELECT symbol, date,
       ifnull(sum(w * m * s) OVER past / nullif(sum(w * m * m) OVER past, 0), 0) AS ewma_beta,
       sqrt(252 * sum(w * s * s) OVER past / sum(w) OVER past) AS ewma_volatility
FROM (
    SELECT *, pow(0.94, -row_number() OVER (PARTITION BY symbol ORDER BY date)) AS w
    FROM complete_pairs
)
WINDOW past AS (PARTITION BY symbol ORDER BY date)
