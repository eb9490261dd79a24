-- uses clean_trips
, valid_areas AS (SELECT * FROM region_areas WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL
  AND max_lon IS NOT NULL AND min_lat <= max_lat AND min_lon <= max_lon) SELECT t.file_name, t.line_no, t.region, t.datasource, t.origin_lon, t.origin_lat FROM trips t
WHERE t.origin_lon IS NOT NULL AND t.region IN (SELECT region FROM valid_areas WHERE region IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM valid_areas a WHERE a.region = t.region AND t.origin_lat BETWEEN a.min_lat AND a.max_lat
                  AND t.origin_lon BETWEEN a.min_lon AND a.max_lon)
