-- uses: forecast_runs, known_betas
SELECT run_date, (date - run_date)::INT AS days_ahead, count(*) AS predictions,
       avg(forecast - rolling_beta) AS bias, avg(abs(forecast - rolling_beta)) AS mae,
       avg((rolling_beta BETWEEN lower_bound AND upper_bound)::INT)
           FILTER (lower_bound IS NOT NULL AND upper_bound IS NOT NULL) AS coverage
FROM forecast_runs JOIN known_betas USING (symbol, date)
WHERE forecast IS NOT NULL
GROUP BY 1, 2
