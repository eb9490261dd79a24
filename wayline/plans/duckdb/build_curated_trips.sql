-- uses clean_trips
, official AS (SELECT lower(trim(region)) AS canonical, min(region) AS name FROM region_areas WHERE region IS NOT NULL GROUP BY 1),
providers AS (SELECT file_name, max_by(datasource, landed_at) AS provider FROM landed_files GROUP BY 1),
first_copies AS (SELECT file_name, min(line_no) AS line_no FROM distinct_lines
                 GROUP BY file_name, region, origin_coord, destination_coord, datetime, datasource),
boxes AS (SELECT * FROM region_areas WHERE region IS NOT NULL AND min_lat <= max_lat AND min_lon <= max_lon),
named AS (SELECT t.* REPLACE (coalesce(o.name, t.region) AS region, coalesce(p.provider, t.datasource) AS datasource)
          FROM trips t JOIN first_copies USING (file_name, line_no) LEFT JOIN official o ON o.canonical = lower(trim(t.region))
          LEFT JOIN providers p ON p.file_name = t.file_name),
judged AS (SELECT *, coalesce(
             NOT EXISTS (SELECT 1 FROM boxes b WHERE b.region = n.region AND n.origin_lat BETWEEN b.min_lat AND b.max_lat AND n.origin_lon BETWEEN b.min_lon AND b.max_lon)
             AND EXISTS (SELECT 1 FROM boxes b WHERE b.region = n.region AND n.origin_lon BETWEEN b.min_lat AND b.max_lat AND n.origin_lat BETWEEN b.min_lon AND b.max_lon), false) AS axes_swapped
           FROM named n)
SELECT region, if(axes_swapped, origin_lat, origin_lon) AS origin_lon, if(axes_swapped, origin_lon, origin_lat) AS origin_lat,
       CASE WHEN NOT axes_swapped THEN destination_lon WHEN abs(destination_lon) <= 90 THEN destination_lat END AS destination_lon,
       CASE WHEN NOT axes_swapped THEN destination_lat WHEN abs(destination_lon) <= 90 THEN destination_lon END AS destination_lat,
       datetime, datasource, trip_date, file_name, line_no, axes_swapped
FROM judged
