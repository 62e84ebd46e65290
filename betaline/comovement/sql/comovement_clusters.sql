-- uses: fund_correlations, quarter_returns
WITH RECURSIVE linked AS (
    FROM fund_correlations WHERE correlation >= 0.9
), reached AS (
    SELECT quarter_start, symbol, symbol AS origin FROM quarter_returns
    UNION
    SELECT quarter_start, peer, origin FROM reached JOIN linked USING (quarter_start, symbol)
)
SELECT quarter_start, symbol, cluster,
       count(*) OVER (PARTITION BY quarter_start, cluster) AS cluster_size,
       ifnull(links, 0) AS links
FROM (SELECT quarter_start, symbol, min(origin) AS cluster FROM reached GROUP BY ALL)
LEFT JOIN (SELECT quarter_start, symbol, count(*) AS links FROM linked GROUP BY ALL)
    USING (quarter_start, symbol)
