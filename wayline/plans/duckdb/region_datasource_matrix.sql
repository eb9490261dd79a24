-- uses clean_trips
, p AS (SELECT region, datasource, count(*) AS trip_count FROM trips GROUP BY ALL)
SELECT region, datasource, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY region) AS share FROM p
