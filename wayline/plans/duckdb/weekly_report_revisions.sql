-- uses clean_trips of (SELECT CAST(arrival_id AS VARCHAR) AS file_name, trip_no AS line_no, region, origin_coord, destination_coord, datetime, datasource FROM arrival_lines)
, copies AS (SELECT CAST(arrival_id AS VARCHAR) AS arrival, file_name AS restated, arrived_at, lead(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at, arrival_id) AS replaced_at FROM file_arrivals),
held AS (SELECT t.region, t.week, c.restated, t.line_no, arrived_at <= week + INTERVAL 8 DAY AND (replaced_at IS NULL OR replaced_at > week + INTERVAL 8 DAY) AS earlier, replaced_at IS NULL AS now
         FROM trips t JOIN copies c ON c.arrival = t.file_name WHERE t.datetime IS NOT NULL),
per_trip AS (SELECT region, week, restated, line_no, bool_or(earlier) AS earlier, bool_or(now) AS now FROM held GROUP BY ALL)
SELECT region, week, count(*) FILTER (WHERE earlier) AS trips_then, count(*) FILTER (WHERE now) AS trips_now,
       count(*) FILTER (WHERE earlier AND NOT now) AS trips_left, count(*) FILTER (WHERE now AND NOT earlier) AS trips_joined
FROM per_trip WHERE earlier OR now GROUP BY ALL
