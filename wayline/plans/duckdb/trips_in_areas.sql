-- uses clean_trips
, valid_areas AS (SELECT * FROM region_areas WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL
  AND max_lon IS NOT NULL AND min_lat <= max_lat AND min_lon <= max_lon) SELECT a.area_id, t.file_name, t.line_no FROM trips t JOIN valid_areas a
  ON t.origin_latitude BETWEEN a.min_lat AND a.max_lat AND t.origin_longitude BETWEEN a.min_lon AND a.max_lon
