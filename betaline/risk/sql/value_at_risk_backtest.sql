-- uses: rolling_value_at_risk
SELECT symbol, count(*) AS days, count(*) FILTER (breached) AS breaches,
       breaches / days AS breach_rate,
       2 * (if(breaches > 0, breaches * ln(breach_rate * 101 / 5), 0)
            + if(breaches < days, (days - breaches) * ln((1 - breach_rate) * 101 / 96), 0))
           AS statistic,
       if(statistic <= 3.841459, 'sound', if(breach_rate > 5 / 101, 'too_low', 'too_high'))
           AS verdict
FROM rolling_value_at_risk
GROUP BY symbol
