SELECT place_id, count(*) AS events, CAST(sum(ons) AS BIGINT) AS boardings,
  count(DISTINCT place_name) AS names
FROM bus_movement b
WHERE NOT EXISTS (SELECT 1 FROM stop_geo g WHERE g.reg_id = b.place_id)
GROUP BY place_id
