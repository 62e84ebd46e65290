-- uses: staged_bars, beta_training_set, market_regime, risk_reward_scatter, forecast_combined
WITH held(name, symbol, date) AS (
    SELECT 'market_data', symbol, date FROM market_data
    UNION ALL SELECT 'sector_metadata', symbol, NULL FROM sector_metadata
    UNION ALL SELECT 'prediction_table', symbol, date FROM prediction_table
    UNION ALL SELECT 'sector_volatility', symbol, date FROM sector_volatility
    UNION ALL SELECT 'market_regime', NULL, date FROM market_regime
    UNION ALL SELECT 'risk_reward_scatter', symbol, date FROM risk_reward_scatter
    UNION ALL SELECT 'forecast_combined', symbol, date FROM forecast_combined
    UNION ALL SELECT 'staged_bars', symbol, date FROM staged_bars
    UNION ALL SELECT 'daily_returns', symbol, date FROM daily_returns
    UNION ALL SELECT 'beta_training_set', symbol, date FROM beta_training_set
), declared(name, kind) AS (
    SELECT unnest(['market_data', 'sector_metadata', 'prediction_table', 'sector_volatility',
                   'market_regime', 'risk_reward_scatter', 'forecast_combined']), 'table'
    UNION ALL SELECT unnest(['staged_bars', 'daily_returns', 'beta_training_set']), 'view'
)
SELECT name, kind, count(held.name) AS row_count,
       if(name = 'market_regime', NULL, count(DISTINCT symbol)) AS symbols,
       min(date) AS first_date, max(date) AS last_date
FROM declared LEFT JOIN held USING (name)
GROUP BY name, kind
