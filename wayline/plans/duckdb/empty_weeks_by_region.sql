-- uses clean_trips
, occ AS (SELECT DISTINCT region, week FROM trips WHERE region IS NOT NULL AND datetime IS NOT NULL),
span AS (SELECT region, min(week) AS lo, max(week) AS hi FROM occ GROUP BY region),
cal AS (SELECT region, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM span)
SELECT region, week FROM cal EXCEPT SELECT region, week FROM occ
