-- uses: prior_betas, daily_returns
SELECT symbol, count(*) AS stress_days, avg(s) AS mean_return,
       avg(prior_beta * m) AS implied_return, avg(s - prior_beta * m) AS shortfall
FROM prior_betas
WHERE m <= (SELECT quantile_cont(daily_return, 0.05) FROM daily_returns WHERE symbol = 'SPY')
GROUP BY symbol
