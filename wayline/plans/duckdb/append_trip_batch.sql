-- uses clean_trips
 SELECT t.region, t.origin_lon, t.origin_lat, t.destination_lon, t.destination_lat, t.datetime, t.datasource, t.trip_date, t.file_name, t.line_no, l.landed_at FROM trips t JOIN landed_files l USING (file_name)
