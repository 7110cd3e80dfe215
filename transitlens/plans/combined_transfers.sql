SELECT tfr_type, CAST(to_route_alpha AS VARCHAR) AS tfr_to, yearmo, peak,
  CAST(sum(trans_count) AS DOUBLE) / count(DISTINCT dateday) AS avg_transfers
FROM (SELECT *, CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM xfers_r2b
      WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
        AND from_operator_id = 22 AND to_operator_id = 21) x
GROUP BY tfr_type, to_route_alpha, to_bus_route_desc, yearmo, peak
UNION
SELECT tfr_type, CAST(to_mstn_id AS VARCHAR) AS tfr_to, yearmo, peak,
  CAST(sum(trans_count) AS DOUBLE) / count(DISTINCT dateday) AS avg_transfers
FROM (SELECT *, CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM xfers_b2r
      WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
        AND from_operator_id = 21 AND to_operator_id = 22) x
GROUP BY tfr_type, to_mstn_id, to_rail_station, yearmo, peak
UNION
SELECT tfr_type, CAST(to_route_alpha AS VARCHAR) AS tfr_to, yearmo, peak,
  CAST(sum(trans_count) AS DOUBLE) / count(DISTINCT dateday) AS avg_transfers
FROM (SELECT *, CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM xfers_b2b
      WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
        AND from_operator_id = 21 AND to_operator_id = 21) x
GROUP BY tfr_type, to_route_alpha, to_bus_route_desc, yearmo, peak
