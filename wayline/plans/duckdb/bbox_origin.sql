-- uses clean_trips
SELECT region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource, trip_date, file_name, line_no, origin_latitude, origin_longitude FROM trips WHERE origin_latitude BETWEEN 40 AND 50 AND origin_longitude BETWEEN 7 AND 11
