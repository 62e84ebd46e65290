-- uses: complete_pairs
SELECT symbol, year(date)::INT AS year, count(up) AS up_days, count(down) AS down_days,
       if(up_days >= 20 AND min(up) < max(up), regr_slope(s, up), NULL) AS up_beta,
       if(down_days >= 20 AND min(down) < max(down), regr_slope(s, down), NULL) AS down_beta
FROM (SELECT *, if(m > 0, m, NULL) AS up, if(m < 0, m, NULL) AS down FROM complete_pairs)
GROUP BY 1, 2
