-- uses clean_trips
, tagged AS (
  SELECT 'box_origin' AS scenario, week FROM trips WHERE origin_latitude BETWEEN 44 AND 48 AND origin_longitude BETWEEN 7.49 AND 13
  UNION ALL SELECT 'region:' || region, week FROM trips WHERE region IN ('Velmora', 'Brastov', 'Ardeno')),
w AS (SELECT scenario, week, count(*) AS n FROM tagged GROUP BY ALL),
a AS (SELECT scenario, avg(n) AS v FROM w GROUP BY scenario),
s AS (SELECT * FROM (VALUES ('box_origin'), ('region:Velmora'), ('region:Brastov'), ('region:Ardeno')) v(scenario))
SELECT s.scenario, coalesce(a.v, 0.0)::DOUBLE AS weekly_avg_trips FROM s LEFT JOIN a USING (scenario)
