-- uses clean_trips
, c AS (SELECT region, origin_latitude, origin_longitude, count(*) AS trip_count FROM trips
  WHERE region IS NOT NULL AND origin_latitude IS NOT NULL AND origin_longitude IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY trip_count DESC, origin_latitude, origin_longitude) AS INTEGER) AS rank FROM c)
SELECT region, rank, origin_latitude, origin_longitude, trip_count FROM r WHERE rank <= 5
