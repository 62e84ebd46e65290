-- uses: daily_bars
WITH verdicts AS (
    SELECT symbol, date,
           open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL AS missing_price,
           open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS non_positive_price,
           high < low AS high_below_low,
           low <= high AND (open < low OR open > high OR close < low OR close > high)
               AS outside_range,
           volume < 0 AS negative_volume
    FROM daily_bars
)
SELECT symbol, date, rule
FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE (symbol, date)) INTO NAME rule VALUE is_broken)
WHERE is_broken
