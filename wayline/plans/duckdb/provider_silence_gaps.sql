-- uses clean_trips
, firsts AS (SELECT file_name, min(datasource) AS provider FROM landed_files GROUP BY file_name),
days AS (SELECT DISTINCT f.provider AS datasource, t.trip_date FROM trips t JOIN firsts f USING (file_name)
         WHERE t.trip_date IS NOT NULL),
nxt AS (SELECT datasource, trip_date, lead(trip_date) OVER (PARTITION BY datasource ORDER BY trip_date) AS next_day FROM days)
SELECT datasource, CAST(trip_date + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(next_day - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', trip_date, next_day) - 1 AS INTEGER) AS silent_days
FROM nxt WHERE date_diff('day', trip_date, next_day) > 1
