-- uses: quarter_returns
SELECT quarter_start, fund.symbol, other.symbol AS peer,
       round(corr(fund.daily_return, other.daily_return), 12) AS correlation
FROM quarter_returns fund JOIN quarter_returns other USING (quarter_start, date)
WHERE fund.symbol <> other.symbol
GROUP BY 1, 2, 3
