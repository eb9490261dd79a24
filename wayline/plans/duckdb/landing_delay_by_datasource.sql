WITH files AS (SELECT datasource, file_name, count(*) AS landings, min(landed_at) AS first_landed_at FROM landed_files GROUP BY ALL),
d AS (SELECT *, date_diff('microsecond', CAST(TRY_CAST(list_extract(string_split(file_name, '/'), list_position(string_split(file_name, '/'), datasource) + 1) AS DATE) + INTERVAL 1 DAY AS TIMESTAMP), first_landed_at) / 3600000000.0 AS delay FROM files)
SELECT datasource, count(*) AS files, count(*) FILTER (WHERE landings > 1) AS resent_files, avg(delay) AS avg_delay_hours, max(delay) AS max_delay_hours FROM d GROUP BY datasource
