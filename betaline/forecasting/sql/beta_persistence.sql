-- uses: sector_volatility
WITH full_windows AS (
    FROM sector_volatility QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date) > 90
), apart AS (
    SELECT symbol, rolling_beta AS y, lag(y, 91) OVER (PARTITION BY symbol ORDER BY date) AS x
    FROM full_windows
)
SELECT symbol, count(*) AS pairs, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(slope > 0 AND slope < 1, 91 * ln(0.5) / ln(slope), NULL) AS half_life_bars
FROM apart
WHERE x IS NOT NULL AND y IS NOT NULL
GROUP BY symbol
HAVING pairs >= 20
