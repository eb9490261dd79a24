-- uses clean_trips
, printed AS (
    SELECT 1 AS section, 'TOTAL TRIPS PER REGION' AS title, region AS value FROM trips
    UNION ALL SELECT 2, 'TOTAL TRIPS PER DATASOURCE', datasource FROM trips
    UNION ALL SELECT 3, 'TOTAL TRIPS PER HOUR OF THE DAY', CAST(hour AS VARCHAR) FROM trips
    UNION ALL SELECT 4, 'TOTAL TRIPS PER DAY OF THE WEEK', day_of_week FROM trips
    UNION ALL SELECT 5, 'TOTAL TRIPS PER MONTH', month FROM trips
), totals AS (SELECT section, title, value, count(*) AS trip_count FROM printed WHERE value IS NOT NULL GROUP BY ALL)
SELECT section, title,
       row_number() OVER (PARTITION BY section
            ORDER BY CASE WHEN section = 3 THEN CAST(value AS INTEGER) END, trip_count DESC, value) AS position,
       value, trip_count
FROM totals
