-- uses clean_trips
, c AS (SELECT week, origin_latitude, origin_longitude, count(*) AS weekly_trips FROM trips WHERE origin_latitude BETWEEN 40 AND 50 AND origin_longitude BETWEEN 7 AND 11 GROUP BY ALL) SELECT round(CAST(CAST(avg(weekly_trips) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS weekly_avg_trips FROM c
