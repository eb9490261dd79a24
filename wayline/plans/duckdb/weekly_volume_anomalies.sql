-- uses clean_trips
, w AS (SELECT region, week, count(*) AS weekly_trips FROM trips WHERE region IS NOT NULL AND week IS NOT NULL GROUP BY ALL), m AS (SELECT region, median(weekly_trips) AS median_trips FROM w GROUP BY region),
d AS (SELECT w.*, m.median_trips, abs(w.weekly_trips - m.median_trips) AS dev FROM w JOIN m USING (region)),
mad AS (SELECT region, median(dev) AS mad FROM d GROUP BY region)
SELECT region, week, weekly_trips, median_trips::DOUBLE AS median_trips, mad::DOUBLE AS mad, (weekly_trips - median_trips) / mad AS score
FROM d JOIN mad USING (region) WHERE mad > 0 AND dev > 3.5 * mad
