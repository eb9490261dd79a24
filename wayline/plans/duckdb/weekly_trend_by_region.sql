-- uses clean_trips
, w AS (SELECT region, week, count(*) AS weekly_trips FROM trips WHERE region IS NOT NULL AND week IS NOT NULL GROUP BY ALL)
SELECT a.region, a.week, a.weekly_trips, coalesce(b.weekly_trips, 0) AS prev_trips, a.weekly_trips - coalesce(b.weekly_trips, 0) AS change
FROM w a LEFT JOIN w b ON a.region = b.region AND b.week = a.week - INTERVAL 7 DAY
