-- uses: fund_correlations
SELECT quarter_start, symbol,
       row_number() OVER (PARTITION BY quarter_start, symbol ORDER BY correlation DESC, peer)::INT
           AS place,
       peer, correlation
FROM fund_correlations
QUALIFY place <= 5
