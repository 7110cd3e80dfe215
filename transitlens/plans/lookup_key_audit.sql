SELECT 'station_name_repeated' AS check_name,
  (SELECT count(*) FROM (SELECT name_od FROM station_dim WHERE name_od IS NOT NULL GROUP BY name_od HAVING count(*) > 1)) AS problems
UNION ALL SELECT 'station_id_repeated',
  (SELECT count(*) FROM (SELECT id FROM station_dim WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'station_null_name', (SELECT count(*) FROM station_dim WHERE name_od IS NULL)
UNION ALL SELECT 'hour_repeated',
  (SELECT count(*) FROM (SELECT period_hour FROM hour_period WHERE period_hour IS NOT NULL GROUP BY period_hour HAVING count(*) > 1))
UNION ALL SELECT 'hour_missing',
  (SELECT count(*) FROM range(24) h(hr) WHERE hr NOT IN (SELECT period_hour FROM hour_period WHERE period_hour IS NOT NULL))
UNION ALL SELECT 'hour_out_of_range',
  (SELECT count(*) FROM hour_period WHERE period_hour IS NULL OR period_hour NOT BETWEEN 0 AND 23)
