-- uses: adjusted_steps, counted_actions
WITH payouts AS (
    SELECT symbol, ex_date,
           amount / (SELECT ifnull(product(amount), 1) FROM counted_actions
                     WHERE symbol = paid.symbol AND kind = 'split' AND ex_date > paid.ex_date)
               AS cash
    FROM counted_actions paid
    WHERE kind = 'dividend'
), credited AS (
    SELECT *, (SELECT ifnull(sum(cash), 0) FROM payouts
               WHERE symbol = step.symbol AND ex_date > previous_date AND ex_date <= date)
                  AS dividends
    FROM adjusted_steps step
)
SELECT symbol, date, dividends, (close + dividends) / previous_close AS gross_return,
       product(gross_return) OVER (PARTITION BY symbol ORDER BY date) AS growth
FROM credited
