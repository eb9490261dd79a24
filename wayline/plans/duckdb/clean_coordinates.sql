-- uses clean_trips
SELECT d.file_name, d.line_no, d.region,
       CASE WHEN t.origin_lon IS NOT NULL THEN 'POINT (' || regexp_extract(d.origin_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 1) || ' ' || regexp_extract(d.origin_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 2) || ')' END AS origin_coord,
       CASE WHEN t.destination_lon IS NOT NULL THEN 'POINT (' || regexp_extract(d.destination_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 1) || ' ' || regexp_extract(d.destination_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 2) || ')' END AS destination_coord,
       d.datetime, d.datasource
FROM distinct_lines d JOIN trips t USING (file_name, line_no)
