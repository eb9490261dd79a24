-- uses clean_trips
, firsts AS (SELECT file_name, min(datasource) AS provider, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, arg_max(declared_rows, landed_at) AS declared_rows FROM landed_files GROUP BY file_name) SELECT t.region, t.origin_lon, t.origin_lat, t.destination_lon, t.destination_lat, t.datetime, t.datasource, t.trip_date, t.file_name, t.line_no, f.last_landed_at FROM trips t JOIN firsts f USING (file_name)
