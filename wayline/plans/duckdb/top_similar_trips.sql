-- uses clean_trips
, g AS (SELECT region, time_of_day, origin_latitude, origin_longitude, destination_latitude, destination_longitude,
       count(*) AS trip_count,
       CASE WHEN count(datasource) > 0 THEN array_to_string(list_sort(list_distinct(list(datasource) FILTER (WHERE datasource IS NOT NULL))), ', ') END AS datasources
FROM trips GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY trip_count DESC, region ASC NULLS LAST, time_of_day ASC NULLS LAST,
            origin_latitude ASC NULLS LAST, origin_longitude ASC NULLS LAST, destination_latitude ASC NULLS LAST,
            destination_longitude ASC NULLS LAST) AS INTEGER) AS rank, *
FROM g ORDER BY rank LIMIT 5
