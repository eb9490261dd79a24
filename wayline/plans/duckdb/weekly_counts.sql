-- uses clean_trips
SELECT week, count(*) AS weekly_trips FROM trips WHERE region = 'Brastov' GROUP BY week
