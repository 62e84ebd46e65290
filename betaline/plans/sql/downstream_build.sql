-- uses: forecast_combined, market_regime, risk_reward_scatter
WITH counts AS (
    SELECT 'forecast_combined' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS('symbol|sector_name|date|type'))
    FROM forecast_combined
    UNION ALL BY NAME
    SELECT 'market_regime' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS('date|tech_bubble_ratio'))
    FROM market_regime
    UNION ALL BY NAME
    SELECT 'risk_reward_scatter' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS(* EXCLUDE (approx_weight_pct)))
    FROM risk_reward_scatter
    UNION ALL BY NAME
    SELECT 'market_regime' AS model, 'unique' AS test, count(date) AS date
    FROM (SELECT date FROM market_regime GROUP BY 1 HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'forecast_combined' AS model, 'unique' AS test, count(key) AS symbol_date
    FROM (SELECT symbol || '-' || date AS key FROM forecast_combined GROUP BY 1 HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'forecast_combined' AS model, 'accepted_values' AS test, count(DISTINCT type) AS type
    FROM forecast_combined
    WHERE type NOT IN ('history', 'forecast')
    UNION ALL BY NAME
    SELECT 'risk_reward_scatter' AS model, 'accepted_values' AS test,
           count(DISTINCT investment_type) AS investment_type
    FROM risk_reward_scatter
    WHERE investment_type NOT IN
        ('Safety (Buy)', 'Momentum (Ride)', 'Toxic (Sell)', 'Stagnant (Avoid)', 'Benchmark')
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, test)) INTO NAME column_name VALUE violations)
