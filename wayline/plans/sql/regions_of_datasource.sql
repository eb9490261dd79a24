-- The distinct regions in which one datasource reported trips.
SELECT DISTINCT region
FROM trips
WHERE datasource = :datasource
