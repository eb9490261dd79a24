-- uses clean_trips
, r AS (SELECT region, count(*) AS n FROM trips WHERE region IS NOT NULL GROUP BY region)
SELECT lower(trim(region)) AS canonical, list_sort(list(region)) AS variants, sum(n) AS trip_count FROM r GROUP BY 1 HAVING count(*) >= 2
