WITH r AS (
  SELECT a.*, b.id
  FROM rail_ridership a JOIN station_dim b ON b.name_od = a.station
  WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
    AND period IN ('AM Peak', 'PM Peak')
), p AS (
  SELECT yearmo, id, period, sum(entry_cnt + transfer_cnt) AS nb, sum(exit_cnt) AS na,
    count(DISTINCT dateday) AS d
  FROM r GROUP BY yearmo, id, period
), q AS (
  SELECT yearmo, id, period,
    CAST(sign(nb) * ((200 * abs(nb) + d) // (2 * d)) / 100.0 AS DOUBLE) AS b,
    CAST(sign(na) * ((200 * abs(na) + d) // (2 * d)) / 100.0 AS DOUBLE) AS a
  FROM p
), s AS (
  SELECT yearmo, id,
    sum(b) FILTER (WHERE period = 'AM Peak') AS am_peak_boardings,
    sum(b) FILTER (WHERE period = 'PM Peak') AS pm_peak_boardings,
    sum(a) FILTER (WHERE period = 'AM Peak') AS am_peak_alightings,
    sum(a) FILTER (WHERE period = 'PM Peak') AS pm_peak_alightings
  FROM q GROUP BY yearmo, id
), dir AS (
  SELECT g.mstn_id AS id, n.name_rr, g.display_name, g.x_coord, g.y_coord
  FROM station_geo g LEFT JOIN station_names n ON n.id = g.mstn_id
)
SELECT s.*, dir.name_rr, dir.display_name, dir.x_coord, dir.y_coord
FROM s LEFT JOIN dir ON dir.id = s.id
