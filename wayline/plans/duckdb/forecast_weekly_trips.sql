-- uses clean_trips
, w AS (SELECT region, week, count(*) AS weekly_trips FROM trips WHERE region IS NOT NULL AND week IS NOT NULL GROUP BY ALL), p AS (SELECT region, (week - DATE '2024-01-01') / 7.0 AS x, weekly_trips::DOUBLE AS y FROM w),
nw AS (SELECT CAST(max(week) + INTERVAL 7 DAY AS DATE) AS next_week FROM w),
f AS (SELECT region, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt FROM p GROUP BY region HAVING count(*) >= 2)
SELECT region, next_week, slope, icpt + slope * ((next_week - DATE '2024-01-01') / 7.0) AS forecast FROM f, nw
