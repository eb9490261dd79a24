-- Mean trips per occupied Monday-based week in one region, to one decimal.
SELECT ROUND(AVG(weekly_trips), 1) AS weekly_avg_trips
FROM (
    SELECT trunc(to_date(datetime), 'week') AS week, COUNT(*) AS weekly_trips
    FROM trips
    WHERE region = :region
    GROUP BY 1
)
