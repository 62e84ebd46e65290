SELECT upper(regexp_replace(entry, '^[\s\v]+|[\s\v]+$', '', 'g')) AS symbol,
       count(*) AS mentions, count(DISTINCT list_id) AS lists
FROM (SELECT list_id, unnest(string_split(symbols, ',')) AS entry FROM watchlists)
WHERE symbol <> ''
GROUP BY symbol
