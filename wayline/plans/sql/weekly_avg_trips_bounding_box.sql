-- Average of the weekly counts of all origin cells inside a box.
SELECT round(avg(trip_count), 1) AS weekly_avg_trips
FROM origin_cell_weeks
WHERE latitude BETWEEN :min_lat AND :max_lat AND longitude BETWEEN :min_lon AND :max_lon
