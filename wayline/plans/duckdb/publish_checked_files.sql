-- uses clean_trips
, files AS (SELECT file_name FROM landed_files UNION SELECT file_name FROM trip_lines),
declared AS (SELECT file_name, arg_max_null(declared_rows, landed_at) AS declared_rows FROM landed_files GROUP BY 1),
counts AS (SELECT d.file_name, count(*) AS lines,
                  count(*) FILTER (WHERE (d.origin_coord IS NOT NULL AND t.origin_lon IS NULL) OR (d.datetime IS NOT NULL AND t.datetime IS NULL)
                                      OR (d.destination_coord IS NOT NULL AND t.destination_lon IS NULL)) AS faulty_lines
           FROM distinct_lines d JOIN trips t USING (file_name, line_no) GROUP BY 1),
judged AS (SELECT file_name, coalesce(lines, 0) AS lines, coalesce(faulty_lines, 0) AS faulty_lines,
                  concat_ws(',', CASE WHEN faulty_lines / lines > 0.02 THEN 'faulty_lines' END, CASE WHEN lines IS NULL THEN 'no_lines' END,
                            CASE WHEN declared_rows <> coalesce(lines, 0) THEN 'row_count' END) AS reasons
           FROM files LEFT JOIN counts USING (file_name) LEFT JOIN declared USING (file_name))
SELECT file_name, lines, faulty_lines, nullif(reasons, '') AS reasons, if(reasons = '', 'published', 'held') AS status FROM judged
