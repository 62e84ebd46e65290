-- uses: prior_betas
SELECT symbol, year(date)::INT AS year, count(*) AS days,
       if(min(s) < max(s), 1 - var_pop(s - prior_beta * m) / var_pop(s), NULL) AS removed_by_beta,
       if(min(s) < max(s), 1 - var_pop(s - m) / var_pop(s), NULL) AS removed_one_for_one
FROM prior_betas
GROUP BY 1, 2
