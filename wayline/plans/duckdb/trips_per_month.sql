-- uses clean_trips
SELECT month, count(*) AS trip_count FROM trips WHERE month IS NOT NULL GROUP BY month
