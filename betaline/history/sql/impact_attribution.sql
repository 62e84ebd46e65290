-- uses: point_in_time_impact
WITH month_ends AS (
    SELECT DISTINCT ON (symbol, month_start) symbol, date_trunc('month', date)::DATE AS month_start,
           ifnull(sector_name, 'Unclassified') AS sector_name, rolling_beta AS beta,
           approx_weight_pct / 100 AS weight
    FROM point_in_time_impact
    WHERE rolling_beta IS NOT NULL
    ORDER BY date DESC
), now AS (
    SELECT * FROM month_ends WHERE weight IS NOT NULL
), was AS (
    SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM now
)
SELECT month_start, sector_name, count(*) AS funds,
       ifnull(sum(now.beta * now.weight), 0) - ifnull(sum(was.beta * was.weight), 0) AS impact_change,
       ifnull(sum((now.beta - was.beta) * (now.weight + was.weight) / 2), 0) AS from_beta,
       impact_change - from_beta AS from_weight
FROM now FULL JOIN was USING (symbol, sector_name, month_start)
WHERE month_start <= (SELECT max(month_start) FROM month_ends)
GROUP BY 1, 2
