-- Who reported last in the two busiest regions: one pass that counts and finds the newest trip.
SELECT region, newest.datasource, newest.datetime
FROM (
    SELECT region,
           min(struct(datetime IS NULL AS untimed,
                      -timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', datetime) AS age,
                      datasource IS NULL AS unnamed, datasource, datetime)) AS newest
    FROM trips
    GROUP BY region
    ORDER BY count(*) DESC, region NULLS LAST
    LIMIT 2
)
WHERE region IS NOT NULL
ORDER BY newest.datetime DESC NULLS LAST
