SELECT download_id, upper(symbol) AS symbol,
       from_json(frame -> 'columns', '[["VARCHAR"]]') AS headers,
       from_json(frame -> 'index', '["VARCHAR"]') AS dates,
       from_json(frame -> 'data', '[["VARCHAR"]]') AS lines
FROM (SELECT *, if(json_valid(payload), payload, NULL) AS frame FROM download_frames)
WHERE json_type(frame, ['$.columns', '$.index', '$.data']) = ['ARRAY', 'ARRAY', 'ARRAY']
  AND list_has_all(['ARRAY', 'NULL'], json_type(frame, '$.data[*]'))
  AND list_has_all(['VARCHAR', 'NULL'], json_type(frame, '$.columns[*][*]'))
  AND list_has_all([1, 2], [ifnull(len(header), 0) FOR header IN headers])
