-- uses: daily_returns
SELECT fund.symbol, date, fund.daily_return AS fund_return, market.daily_return AS market_return
FROM daily_returns fund JOIN daily_returns market USING (date)
WHERE fund.symbol <> 'SPY' AND market.symbol = 'SPY'
