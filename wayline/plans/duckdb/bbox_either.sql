-- uses clean_trips
, f AS (SELECT *, coalesce(origin_latitude BETWEEN 40 AND 50 AND origin_longitude BETWEEN 7 AND 11, false) AS origin_inside,
       coalesce(destination_latitude BETWEEN 40 AND 50 AND destination_longitude BETWEEN 7 AND 11, false) AS destination_inside FROM trips)
SELECT region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource, trip_date, file_name, line_no, origin_inside, destination_inside FROM f WHERE origin_inside OR destination_inside
