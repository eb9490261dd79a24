-- uses clean_trips
, w AS (SELECT week, count(*) AS n FROM trips GROUP BY week)
SELECT coalesce(avg(n), 0.0)::DOUBLE AS weekly_avg_trips FROM w
