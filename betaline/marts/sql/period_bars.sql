-- uses: daily_bars
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start,
       arg_min(open, date) AS open, max(high) AS high, min(low) AS low,
       arg_max(close, date) AS close, try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM daily_bars)
GROUP BY 1, 2, 3
