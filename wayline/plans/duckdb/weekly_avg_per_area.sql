-- uses clean_trips
, valid_areas AS (SELECT * FROM region_areas WHERE min_lat IS NOT NULL AND max_lat IS NOT NULL AND min_lon IS NOT NULL
  AND max_lon IS NOT NULL AND min_lat <= max_lat AND min_lon <= max_lon), cw AS (SELECT a.area_id, t.week, t.origin_latitude, t.origin_longitude, count(*) AS n FROM trips t JOIN valid_areas a
  ON t.origin_latitude BETWEEN a.min_lat AND a.max_lat AND t.origin_longitude BETWEEN a.min_lon AND a.max_lon GROUP BY ALL),
pa AS (SELECT area_id, avg(n) AS cell_mean, sum(n) / count(DISTINCT coalesce(CAST(week AS VARCHAR), 'null')) AS week_mean FROM cw GROUP BY area_id)
SELECT r.area_id, r.area_name, (r.area_id IN (SELECT area_id FROM valid_areas)) AS valid,
       CASE WHEN r.area_id IN (SELECT area_id FROM valid_areas) THEN round(CAST(CAST(pa.cell_mean AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE END AS per_cell_avg,
       CASE WHEN r.area_id IN (SELECT area_id FROM valid_areas) THEN coalesce(pa.week_mean, 0.0)::DOUBLE END AS origin_avg
FROM region_areas r LEFT JOIN pa USING (area_id)
