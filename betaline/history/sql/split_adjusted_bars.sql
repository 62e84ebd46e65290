-- uses: daily_bars, counted_actions
SELECT symbol, date, split_factor, COLUMNS('open|high|low|close') / split_factor,
       volume * split_factor AS volume
FROM (
    SELECT *, (SELECT ifnull(product(amount), 1) FROM counted_actions
               WHERE symbol = bar.symbol AND kind = 'split' AND ex_date > date) AS split_factor
    FROM daily_bars bar
)
