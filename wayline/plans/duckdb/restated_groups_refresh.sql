-- uses clean_trips of (SELECT file_name, trip_no AS line_no, region, origin_coord, destination_coord, datetime, datasource FROM arrival_lines JOIN (SELECT file_name, arg_max(arrival_id, (arrived_at, arrival_id)) AS arrival_id FROM file_arrivals GROUP BY 1) USING (arrival_id))
SELECT region, time_of_day, origin_latitude, origin_longitude, destination_latitude, destination_longitude,
       count(*) AS trip_count,
       CASE WHEN count(datasource) > 0 THEN array_to_string(list_sort(list_distinct(list(datasource) FILTER (WHERE datasource IS NOT NULL))), ', ') END AS datasources
FROM trips GROUP BY ALL
