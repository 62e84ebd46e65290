-- uses: close_steps, daily_bars
SELECT symbol, date,
       if(close > 0 AND previous_close > 0, ln(close / previous_close), NULL) AS log_return,
       if(close > 0, ln(close / first_close), NULL) AS cumulative_log_return
FROM close_steps
LEFT JOIN (
    SELECT symbol, arg_min(close, date) AS first_close FROM daily_bars WHERE close > 0 GROUP BY ALL
) USING (symbol)
