-- uses: daily_returns
WITH spikes AS (
    SELECT symbol, date, daily_return,
           stddev_samp(daily_return) OVER baseline AS baseline_volatility,
           (daily_return - avg(daily_return) OVER baseline) / baseline_volatility AS z_score
    FROM daily_returns
    WHERE daily_return IS NOT NULL
    WINDOW baseline AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER baseline = 90 AND abs(z_score) > 4
        AND min(daily_return) OVER baseline < max(daily_return) OVER baseline
)
SELECT *, bool_or(symbol = 'SPY') OVER (PARTITION BY date) AS market_wide FROM spikes
