-- uses clean_trips
SELECT region, count(*) AS trip_count FROM trips WHERE region IS NOT NULL GROUP BY region
