SELECT station, count(*) AS row_count, count(DISTINCT dateday) AS days,
  CAST(sum(entry_cnt) AS BIGINT) AS entries
FROM rail_ridership r
WHERE NOT EXISTS (SELECT 1 FROM station_dim d WHERE d.name_od = r.station)
GROUP BY station
