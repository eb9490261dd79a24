-- uses clean_trips
SELECT region, time_of_day, origin_latitude, origin_longitude, destination_latitude, destination_longitude,
       count(datasource) AS trip_count,
       CASE WHEN count(datasource) > 0 THEN array_to_string(list_sort(list_distinct(list(datasource) FILTER (WHERE datasource IS NOT NULL))), ', ') END AS datasources
FROM trips
WHERE region IS NOT NULL AND origin_latitude IS NOT NULL AND origin_longitude IS NOT NULL
  AND destination_latitude IS NOT NULL AND destination_longitude IS NOT NULL
GROUP BY ALL
