SELECT upper(symbol) AS symbol, ex_date, lower(kind) AS kind, arg_max(amount, action_id) AS amount
FROM corporate_actions
WHERE symbol IS NOT NULL AND ex_date IS NOT NULL AND isfinite(amount) AND amount > 0
GROUP BY 1, 2, 3
