-- uses: staged_bars, daily_returns, sector_volatility
WITH counts AS (
    SELECT 'sector_metadata' AS model, 'not_null' AS test, count(*) - count(COLUMNS(*))
    FROM sector_metadata
    UNION ALL BY NAME
    SELECT 'staged_bars' AS model, 'not_null' AS test, count(*) - count(COLUMNS('symbol|close'))
    FROM staged_bars
    UNION ALL BY NAME
    SELECT 'daily_returns' AS model, 'not_null' AS test, count(*) - count(COLUMNS('daily_return'))
    FROM daily_returns
    UNION ALL BY NAME
    SELECT 'sector_volatility' AS model, 'not_null' AS test,
           count(*) - count(COLUMNS('symbol|sector_name|date|rolling_beta|weighted_impact'))
    FROM sector_volatility
    UNION ALL BY NAME
    SELECT 'sector_metadata' AS model, 'unique' AS test, count(symbol) AS symbol
    FROM (SELECT symbol FROM sector_metadata GROUP BY 1 HAVING count(*) > 1)
    UNION ALL BY NAME
    SELECT 'staged_bars' AS model, 'unique' AS test, count(pk_symbol_date) AS pk_symbol_date
    FROM (SELECT pk_symbol_date FROM staged_bars GROUP BY 1 HAVING count(*) > 1)
)
SELECT *, violations = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (model, test)) INTO NAME column_name VALUE violations)
