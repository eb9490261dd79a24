-- uses clean_trips
SELECT week, origin_latitude, origin_longitude, count(*) AS weekly_trips FROM trips WHERE origin_latitude BETWEEN 40 AND 50 AND origin_longitude BETWEEN 7 AND 11 GROUP BY ALL
