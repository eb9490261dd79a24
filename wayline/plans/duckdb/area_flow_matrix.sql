-- uses clean_trips
, valid_areas AS (SELECT * FROM region_areas WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL
  AND max_lon IS NOT NULL AND min_lat <= max_lat AND min_lon <= max_lon)
SELECT o.area_id AS origin_area_id, d.area_id AS destination_area_id, t.week, count(*) AS trip_count
FROM trips t
JOIN valid_areas o ON t.origin_latitude BETWEEN o.min_lat AND o.max_lat AND t.origin_longitude BETWEEN o.min_lon AND o.max_lon
JOIN valid_areas d ON t.destination_latitude BETWEEN d.min_lat AND d.max_lat AND t.destination_longitude BETWEEN d.min_lon AND d.max_lon
GROUP BY ALL
