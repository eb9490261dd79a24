-- uses clean_trips of (SELECT * FROM trip_lines UNION ALL BY NAME SELECT * EXCLUDE (provider) FROM handover_lines)
, providers AS (SELECT file_name, max_by(datasource, landed_at) AS provider FROM landed_files GROUP BY 1
                UNION ALL SELECT DISTINCT file_name, provider FROM handover_lines),
reports AS (SELECT t.*, p.provider FROM trips t JOIN providers p USING (file_name))
SELECT a.file_name AS first_file, a.line_no AS first_line, a.provider AS first_provider, a.datetime AS first_datetime,
       b.file_name AS second_file, b.line_no AS second_line, b.provider AS second_provider, b.datetime AS second_datetime
FROM reports a JOIN reports b USING (origin_latitude, origin_longitude, destination_latitude, destination_longitude)
WHERE a.provider <> b.provider AND (a.datetime, a.provider) < (b.datetime, b.provider) AND b.datetime <= a.datetime + INTERVAL 5 MINUTE
