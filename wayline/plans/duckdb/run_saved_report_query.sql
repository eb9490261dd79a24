-- uses clean_trips
, w AS (SELECT week, count(*) AS n FROM trips WHERE region = 'Brastov' GROUP BY week) SELECT round(CAST(CAST(avg(n) AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS weekly_avg_trips FROM w
