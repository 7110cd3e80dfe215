-- Average weekday boardings and alightings per station, rounded half up.
WITH r AS (
  SELECT a.*, b.id
  FROM rail_ridership a LEFT JOIN station_dim b ON b.name_od = a.station
  WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
), g AS (
  SELECT yearmo, servicetype, period, station, id,
         sum(entry_cnt + transfer_cnt) AS nb, sum(exit_cnt) AS na, count(DISTINCT dateday) AS d
  FROM r GROUP BY yearmo, servicetype, period, station, id
)
SELECT yearmo, servicetype, period, station, id,
  CAST(CASE WHEN (d) = 0 THEN NULL ELSE sign(nb) * sign(d) * ((2 * 100 * abs(nb) + abs(d)) // (2 * abs(d))) / 100.0 END AS DOUBLE) AS avg_boardings,
  CAST(CASE WHEN (d) = 0 THEN NULL ELSE sign(na) * sign(d) * ((2 * 100 * abs(na) + abs(d)) // (2 * abs(d))) / 100.0 END AS DOUBLE) AS avg_alightings
FROM g
