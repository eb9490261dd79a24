-- uses clean_trips
SELECT region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource, trip_date, file_name, line_no FROM trips WHERE datasource = 'trackr_app'
