-- Clean trips: one row per distinct (file_name, line_no) with parsed points and times.
WITH distinct_lines AS (
    SELECT DISTINCT ON (file_name, line_no) * FROM trip_lines
),
point_text AS (
    SELECT region, datasource, file_name, line_no, datetime AS dt_text,
           regexp_extract(origin_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 1) AS o1,
           regexp_extract(origin_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 2) AS o2,
           regexp_extract(destination_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 1) AS d1,
           regexp_extract(destination_coord, '^\s*(?:POINT\s*\()?\s*([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s+([-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?)\s*\)?\s*$', 2) AS d2
    FROM distinct_lines
),
numbers AS (
    SELECT *,
           TRY_CAST(o1 AS DOUBLE) AS olon, TRY_CAST(o2 AS DOUBLE) AS olat,
           TRY_CAST(d1 AS DOUBLE) AS dlon, TRY_CAST(d2 AS DOUBLE) AS dlat,
           regexp_matches(dt_text, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2})?$') AS dt_ok,
           regexp_matches(dt_text, '[+-]\d{2}:\d{2}$') AS has_offset
    FROM point_text
),
times AS (
    SELECT *,
           try_strptime(substr(dt_text, 1, 10) || ' ' || substr(dt_text, 12, 8), '%Y-%m-%d %H:%M:%S')
             + to_microseconds(CAST(rpad(coalesce(nullif(regexp_extract(dt_text, '^.{19}\.(\d{1,6})', 1), ''), '0'), 6, '0') AS BIGINT)) AS local_dt,
           CASE WHEN has_offset THEN TRY_CAST(substr(dt_text, -5, 2) AS INTEGER) END AS off_h,
           CASE WHEN has_offset THEN TRY_CAST(substr(dt_text, -2, 2) AS INTEGER) END AS off_m
    FROM numbers
),
clean_trips AS (
    SELECT region,
           CASE WHEN o1 <> '' AND abs(olon) <= 180 AND abs(olat) <= 90 THEN olon END AS origin_lon,
           CASE WHEN o1 <> '' AND abs(olon) <= 180 AND abs(olat) <= 90 THEN olat END AS origin_lat,
           CASE WHEN d1 <> '' AND abs(dlon) <= 180 AND abs(dlat) <= 90 THEN dlon END AS destination_lon,
           CASE WHEN d1 <> '' AND abs(dlon) <= 180 AND abs(dlat) <= 90 THEN dlat END AS destination_lat,
           CAST(CASE WHEN NOT coalesce(dt_ok, false) THEN NULL
                     WHEN NOT has_offset THEN local_dt
                     WHEN off_h > 23 OR off_m > 59 THEN NULL
                     WHEN substr(dt_text, -6, 1) = '+' THEN local_dt - to_hours(off_h) - to_minutes(off_m)
                     ELSE local_dt + to_hours(off_h) + to_minutes(off_m) END AS TIMESTAMP) AS datetime,
           datasource, file_name, line_no
    FROM times
),
trips AS (
    SELECT region, origin_lon, origin_lat, destination_lon, destination_lat, datetime, datasource,
           CAST(datetime AS DATE) AS trip_date, file_name, line_no,
           round(CAST(CAST(origin_lat AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS origin_latitude,
           round(CAST(CAST(origin_lon AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS origin_longitude,
           round(CAST(CAST(destination_lat AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS destination_latitude,
           round(CAST(CAST(destination_lon AS VARCHAR) AS DECIMAL(38, 18)), 1)::DOUBLE AS destination_longitude,
           CASE WHEN hour(datetime) BETWEEN 5 AND 11 THEN 'Morning'
                WHEN hour(datetime) BETWEEN 12 AND 18 THEN 'Afternoon'
                ELSE 'Night' END AS time_of_day,
           CAST(hour(datetime) AS INTEGER) AS hour,
           dayname(datetime) AS day_of_week,
           monthname(datetime) AS month,
           CAST(date_trunc('week', datetime) AS DATE) AS week
    FROM clean_trips
)
