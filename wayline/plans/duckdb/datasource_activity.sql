-- uses clean_trips
SELECT datasource, count(*) AS trip_count, count(DISTINCT region) AS region_count,
       min(datetime) AS first_trip, max(datetime) AS last_trip, count(DISTINCT week) AS active_weeks
FROM trips WHERE datasource IS NOT NULL GROUP BY datasource
