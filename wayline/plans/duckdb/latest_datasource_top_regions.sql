-- uses clean_trips
, top AS (SELECT region, count(*) AS n FROM trips GROUP BY region ORDER BY n DESC, region ASC NULLS LAST LIMIT 2)SELECT region, datasource, datetime FROM (
  SELECT region, datasource, datetime, row_number() OVER (PARTITION BY region ORDER BY datetime DESC NULLS LAST, datasource ASC NULLS LAST) AS rn
  FROM trips WHERE region IN (SELECT region FROM top WHERE region IS NOT NULL)) WHERE rn = 1
