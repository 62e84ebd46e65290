-- uses: adjusted_steps
SELECT symbol, date, count(*) OVER recent AS observations,
       if(min(m) OVER recent = max(m) OVER recent, 0, regr_slope(s, m) OVER recent) AS log_beta
FROM (SELECT *, ln(close / previous_close) AS s FROM adjusted_steps WHERE symbol <> 'SPY')
JOIN (SELECT date, ln(close / previous_close) AS m FROM adjusted_steps WHERE symbol = 'SPY')
    USING (date)
WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 90 PRECEDING)
