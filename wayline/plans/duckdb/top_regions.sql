-- uses clean_trips
SELECT region, count(*) AS number_of_trips FROM trips GROUP BY region ORDER BY number_of_trips DESC, region ASC NULLS LAST LIMIT 2
