-- uses clean_trips
SELECT day_of_week, count(*) AS trip_count FROM trips WHERE day_of_week IS NOT NULL GROUP BY day_of_week
