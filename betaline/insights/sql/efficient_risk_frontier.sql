-- uses: risk_reward_scatter
WITH points AS (
    -- DuckDB adds up equal windows in different orders, so they tie only once rounded.
    SELECT *, round(avg_risk_beta, 11) AS risk FROM risk_reward_scatter
)
SELECT date, symbol, avg_risk_beta, total_return_pct, investment_type
FROM points fund
ANTI JOIN points rival
       ON rival.date = fund.date
      AND rival.risk <= fund.risk AND rival.total_return_pct >= fund.total_return_pct
      AND (rival.risk < fund.risk OR rival.total_return_pct > fund.total_return_pct)
WHERE total_return_pct IS NOT NULL
