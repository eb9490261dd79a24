-- uses clean_trips
, p AS (SELECT region, time_of_day, count(*) AS trip_count FROM trips WHERE region IS NOT NULL GROUP BY ALL)
SELECT region, time_of_day, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY region) AS share FROM p
