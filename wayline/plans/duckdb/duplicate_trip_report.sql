-- uses clean_trips
SELECT file_name, region, origin_coord, destination_coord, datetime, datasource, count(*) AS copies, list_sort(list(line_no)) AS line_nos
FROM distinct_lines GROUP BY ALL HAVING count(*) >= 2
