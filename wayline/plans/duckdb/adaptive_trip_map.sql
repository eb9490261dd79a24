-- uses clean_trips
, origins AS (SELECT origin_lon AS lon, origin_lat AS lat FROM trips WHERE origin_lon IS NOT NULL),
levels AS (SELECT level::INTEGER AS level, 360.0::DOUBLE / 2 ** level AS width, 180.0::DOUBLE / 2 ** level AS height FROM range(21) r(level)),
placed AS (SELECT level, width, height, least(floor((lon + 180) / width), 2 ** level - 1) AS x, least(floor((lat + 90) / height), 2 ** level - 1) AS y FROM origins, levels),
cells AS (SELECT level, width, height, x, y, count(*) AS trip_count FROM placed GROUP BY ALL)
SELECT c.level, -180 + c.x * c.width AS min_lon, -90 + c.y * c.height AS min_lat, -180 + (c.x + 1) * c.width AS max_lon,
       -90 + (c.y + 1) * c.height AS max_lat, c.trip_count
FROM cells c LEFT JOIN cells p ON p.level = c.level - 1 AND p.x = floor(c.x / 2) AND p.y = floor(c.y / 2)
WHERE (c.level = 0 OR p.trip_count > 1000) AND (c.trip_count <= 1000 OR c.level = 20)
