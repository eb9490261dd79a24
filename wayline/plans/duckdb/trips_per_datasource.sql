-- uses clean_trips
SELECT datasource, count(*) AS trip_count FROM trips WHERE datasource IS NOT NULL GROUP BY datasource
