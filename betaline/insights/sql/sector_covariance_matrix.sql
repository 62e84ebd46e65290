-- uses: sector_composite_index
SELECT year(date)::INT AS year, sector_a, sector_b, count(*) AS sessions,
       covar_samp(a, b) AS covariance,
       if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS correlation
FROM (SELECT date, sector_name AS sector_a, sector_return AS a FROM sector_composite_index)
JOIN (SELECT date, sector_name AS sector_b, sector_return AS b FROM sector_composite_index)
    USING (date)
WHERE sector_a <= sector_b
GROUP BY 1, 2, 3
HAVING sessions >= 2
