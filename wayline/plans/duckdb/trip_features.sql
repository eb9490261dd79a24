-- uses clean_trips
SELECT file_name, line_no, origin_latitude, origin_longitude, destination_latitude, destination_longitude,
       time_of_day, hour, day_of_week, month, week FROM trips
