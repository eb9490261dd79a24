-- uses clean_trips
, top AS (SELECT region, count(*) AS n FROM trips GROUP BY region ORDER BY n DESC, region ASC NULLS LAST LIMIT 2) SELECT region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource, trip_date, file_name, line_no FROM trips WHERE region IN (SELECT region FROM top WHERE region IS NOT NULL)
