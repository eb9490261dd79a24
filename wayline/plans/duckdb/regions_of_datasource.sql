-- uses clean_trips
SELECT DISTINCT region FROM trips WHERE datasource = 'trackr_app'
