-- uses clean_trips
SELECT region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource, trip_date, file_name, line_no, destination_latitude, destination_longitude FROM trips WHERE destination_latitude BETWEEN 40 AND 50 AND destination_longitude BETWEEN 7 AND 11
