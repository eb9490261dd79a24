-- uses clean_trips
, w AS (SELECT region, week, count(*) AS n FROM trips WHERE region IS NOT NULL GROUP BY ALL) SELECT region, count(*) AS weeks, sum(n) / count(*) AS weekly_avg_trips FROM w GROUP BY region
