-- uses clean_trips
, firsts AS (SELECT file_name, min(datasource) AS provider, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, arg_max(declared_rows, landed_at) AS declared_rows FROM landed_files GROUP BY file_name), l AS (SELECT f.provider, t.datetime, date_diff('microsecond', t.datetime, f.first_landed_at) / 3600000000.0 AS lag
  FROM trips t JOIN firsts f USING (file_name))
SELECT provider AS datasource, count(*) AS lines, count(datetime) AS timed_lines, count(*) FILTER (WHERE lag > 48) AS late_lines, max(lag) AS max_lag_hours
FROM l GROUP BY provider
