WITH r AS (
  SELECT a.*, b.id, CASE WHEN a.period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak
  FROM rail_ridership a LEFT JOIN station_dim b ON b.name_od = a.station
  WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
)
SELECT yearmo, peak, id AS station_route,
  CAST(sum(entry_cnt + transfer_cnt) AS DOUBLE) / count(DISTINCT dateday) AS avg_boardings
FROM r GROUP BY yearmo, servicetype, peak, station, id
