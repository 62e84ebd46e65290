-- uses: daily_bars
WITH steps AS (
    SELECT symbol, date, lag(date) OVER fund AS previous_date,
           lag(close) OVER fund / close AS price_ratio
    FROM daily_bars
    WHERE close > 0
    WINDOW fund AS (PARTITION BY symbol ORDER BY date)
), usual AS (
    SELECT unnest([ratio, 1 / ratio]) AS split_ratio
    FROM unnest([1.5, 2, 3, 4, 5, 10]::DOUBLE[]) AS ratios(ratio)
)
SELECT symbol, date, price_ratio, split_ratio,
       EXISTS (FROM corporate_actions report
               WHERE upper(report.symbol) = steps.symbol AND lower(kind) = 'split'
                 AND ex_date > previous_date AND ex_date <= date) AS reported
FROM steps JOIN usual ON price_ratio / split_ratio BETWEEN 0.92 AND 1.08
