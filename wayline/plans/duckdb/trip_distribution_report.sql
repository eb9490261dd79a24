-- uses clean_trips
SELECT 'region' AS dimension, region AS value, count(*) AS trip_count FROM trips WHERE region IS NOT NULL GROUP BY 2
UNION ALL SELECT 'datasource', datasource, count(*) FROM trips WHERE datasource IS NOT NULL GROUP BY 2
UNION ALL SELECT 'hour', CAST(hour AS VARCHAR), count(*) FROM trips WHERE hour IS NOT NULL GROUP BY 2
UNION ALL SELECT 'weekday', day_of_week, count(*) FROM trips WHERE day_of_week IS NOT NULL GROUP BY 2
UNION ALL SELECT 'month', month, count(*) FROM trips WHERE month IS NOT NULL GROUP BY 2
