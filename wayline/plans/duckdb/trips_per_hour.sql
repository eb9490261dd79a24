-- uses clean_trips
SELECT hour, count(*) AS trip_count FROM trips WHERE hour IS NOT NULL GROUP BY hour
