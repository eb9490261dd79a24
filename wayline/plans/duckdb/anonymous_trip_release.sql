-- uses clean_trips
, first_copies AS (SELECT file_name, min(line_no) AS line_no FROM distinct_lines GROUP BY file_name, region, origin_coord, destination_coord, datetime, datasource),
counted AS (SELECT time_of_day, origin_latitude AS a, origin_longitude AS b, destination_latitude AS c, destination_longitude AS d,
              round(CAST(CAST(origin_lat AS VARCHAR) AS DECIMAL(38, 18)), 0)::DOUBLE AS wa, round(CAST(CAST(origin_lon AS VARCHAR) AS DECIMAL(38, 18)), 0)::DOUBLE AS wb,
              round(CAST(CAST(destination_lat AS VARCHAR) AS DECIMAL(38, 18)), 0)::DOUBLE AS wc, round(CAST(CAST(destination_lon AS VARCHAR) AS DECIMAL(38, 18)), 0)::DOUBLE AS wd
            FROM trips JOIN first_copies USING (file_name, line_no)),
fine AS (SELECT time_of_day, a, b, c, d, count(*) AS n FROM counted WHERE a IS NOT NULL AND c IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
rest AS (SELECT x.* FROM counted x ANTI JOIN fine USING (time_of_day, a, b, c, d)),
wide AS (SELECT time_of_day, wa, wb, wc, wd, count(*) AS n FROM rest WHERE a IS NOT NULL AND c IS NOT NULL GROUP BY ALL HAVING count(*) >= 10)
SELECT 0.1::DOUBLE AS grid, time_of_day, a AS origin_latitude, b AS origin_longitude, c AS destination_latitude, d AS destination_longitude, n AS trip_count FROM fine
UNION ALL SELECT 1.0, * FROM wide
UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, NULL, n FROM (SELECT count(*) - (SELECT coalesce(sum(n), 0) FROM fine) - (SELECT coalesce(sum(n), 0) FROM wide) AS n FROM counted) WHERE n > 0
