SELECT symbol, date, count(*) AS copies,
       count(DISTINCT (open, high, low, close, volume)) AS versions
FROM market_data
GROUP BY ALL
HAVING copies > 1
