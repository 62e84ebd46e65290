-- uses: daily_returns
SELECT *, 100 * product(1 + sector_return) OVER (PARTITION BY sector_name ORDER BY date)
              AS index_level
FROM (
    SELECT sector_name, date, count(*) AS members,
           weighted_avg(daily_return, approx_weight_pct) AS sector_return
    FROM daily_returns JOIN sector_metadata USING (symbol)
    WHERE symbol <> 'SPY' AND daily_return IS NOT NULL AND sector_name IS NOT NULL
      AND isfinite(approx_weight_pct) AND approx_weight_pct > 0
    GROUP BY sector_name, date
)
