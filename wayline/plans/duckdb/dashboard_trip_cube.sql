-- uses clean_trips
, t AS (
    SELECT region, datasource, CAST(date_trunc('month', datetime) AS DATE) AS start_month, time_of_day, CAST(datetime AS DATE) AS day,
           CASE WHEN origin_latitude IS NOT NULL AND origin_longitude IS NOT NULL
                THEN concat(origin_latitude, ' ', origin_longitude) END AS origin
    FROM trips
)
SELECT concat_ws(',', CASE WHEN grouping(region) = 1 THEN 'region' END, CASE WHEN grouping(datasource) = 1 THEN 'datasource' END,
                 CASE WHEN grouping(start_month) = 1 THEN 'month' END, CASE WHEN grouping(time_of_day) = 1 THEN 'time_of_day' END) AS totalled,
       region, datasource, start_month AS month, time_of_day, count(*) AS trip_count, count(DISTINCT origin) AS origin_cells,
       count(DISTINCT day) AS active_days
FROM t GROUP BY CUBE (region, datasource, start_month, time_of_day)
