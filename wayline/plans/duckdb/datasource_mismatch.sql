-- uses clean_trips
, firsts AS (SELECT file_name, min(datasource) AS provider, count(*) AS landings, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at, arg_max(declared_rows, landed_at) AS declared_rows FROM landed_files GROUP BY file_name) SELECT d.file_name, d.line_no, d.datasource AS line_datasource, f.provider AS file_datasource
FROM distinct_lines d JOIN firsts f USING (file_name) WHERE d.datasource IS DISTINCT FROM f.provider
