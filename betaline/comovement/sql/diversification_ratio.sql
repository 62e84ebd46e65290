-- uses: quarter_returns
WITH held AS (
    SELECT *, stddev_samp(daily_return) OVER (PARTITION BY quarter_start, symbol) AS volatility
    FROM quarter_returns JOIN sector_metadata USING (symbol)
    WHERE isfinite(approx_weight_pct) AND approx_weight_pct > 0
), portfolio AS (
    SELECT quarter_start, count(*) AS funds, weighted_avg(volatility, approx_weight_pct) AS alone,
           weighted_avg(daily_return, approx_weight_pct) AS index_return
    FROM held
    GROUP BY quarter_start, date
)
SELECT quarter_start, funds, avg(alone) AS fund_volatility,
       stddev_samp(index_return) AS index_volatility,
       fund_volatility / nullif(index_volatility, 0) AS diversification_ratio,
       diversification_ratio ** 2 AS independent_bets
FROM portfolio
GROUP BY quarter_start, funds
