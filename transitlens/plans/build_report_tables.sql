SELECT 'rail_station_peak' AS report, (SELECT count(*) FROM (-- Average weekday boardings and alightings per station, rounded half up.
WITH r AS (
  SELECT a.*, b.id
  FROM rail_ridership a LEFT JOIN station_dim b ON b.name_od = a.station
  WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
    AND period IN ('AM Peak', 'PM Peak')
), g AS (
  SELECT yearmo, servicetype, period, station, id,
         sum(entry_cnt + transfer_cnt) AS nb, sum(exit_cnt) AS na, count(DISTINCT dateday) AS d
  FROM r GROUP BY yearmo, servicetype, period, station, id
)
SELECT yearmo, servicetype, period, station, id,
  CAST(CASE WHEN (d) = 0 THEN NULL ELSE sign(nb) * sign(d) * ((2 * 100 * abs(nb) + abs(d)) // (2 * abs(d))) / 100.0 END AS DOUBLE) AS avg_boardings,
  CAST(CASE WHEN (d) = 0 THEN NULL ELSE sign(na) * sign(d) * ((2 * 100 * abs(na) + abs(d)) // (2 * abs(d))) / 100.0 END AS DOUBLE) AS avg_alightings
FROM g
)) AS row_count
UNION ALL SELECT 'bus_stop_peak', (SELECT count(*) FROM (WITH h AS (
  SELECT b.*, tp.period_desc AS period
  FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
  WHERE (date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17'
)
SELECT date_year_month, period, place_id AS reg_id, route_id, route, i_stop_sequence, place_name,
  CAST(sum(ons) AS DOUBLE) / count(DISTINCT svc_date) AS avg_boardings,
  CAST(sum(offs) AS DOUBLE) / count(DISTINCT svc_date) AS avg_alightings
FROM h
GROUP BY date_year_month, date_holiday, period, place_id, route_id, route, i_stop_sequence, place_name
HAVING period IN ('AM Peak', 'PM Peak')
))
UNION ALL SELECT 'transfer_share', (SELECT count(*) FROM (WITH rail_parts AS (
  SELECT yearmo, peak, id AS station_route, sum(entry_cnt + transfer_cnt) AS s, count(DISTINCT dateday) AS d
  FROM (SELECT a.*, b.id, CASE WHEN a.period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak
        FROM rail_ridership a LEFT JOIN station_dim b ON b.name_od = a.station
        WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31') r
  GROUP BY yearmo, servicetype, peak, station, id
), bus_parts AS (
  SELECT date_year_month AS yearmo, CASE WHEN period IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak, route AS station_route,
    sum(ons) AS s, 1 AS d
  FROM (SELECT b.*, tp.period_desc AS period
        FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
        WHERE (date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17') h
  GROUP BY date_year_month, svc_date, date_holiday, date_service_type, period, route
), boardings AS (
  SELECT DISTINCT ON (yearmo, peak, station_route, avg_boardings) *
  FROM (SELECT *, CAST(s AS DOUBLE) / d AS avg_boardings FROM rail_parts
        UNION ALL SELECT *, CAST(s AS DOUBLE) / d FROM bus_parts) u
), xparts AS (
  SELECT tfr_type, CAST(to_route_alpha AS VARCHAR) AS tfr_to, yearmo, peak,
    sum(trans_count) AS s, count(DISTINCT dateday) AS d
  FROM (SELECT *, CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM xfers_r2b
        WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
          AND from_operator_id = 22 AND to_operator_id = 21) x
  GROUP BY tfr_type, to_route_alpha, to_bus_route_desc, yearmo, peak
  UNION ALL
  SELECT tfr_type, CAST(to_mstn_id AS VARCHAR) AS tfr_to, yearmo, peak,
    sum(trans_count) AS s, count(DISTINCT dateday) AS d
  FROM (SELECT *, CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM xfers_b2r
        WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
          AND from_operator_id = 21 AND to_operator_id = 22) x
  GROUP BY tfr_type, to_mstn_id, to_rail_station, yearmo, peak
  UNION ALL
  SELECT tfr_type, CAST(to_route_alpha AS VARCHAR) AS tfr_to, yearmo, peak,
    sum(trans_count) AS s, count(DISTINCT dateday) AS d
  FROM (SELECT *, CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak FROM xfers_b2b
        WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
          AND from_operator_id = 21 AND to_operator_id = 21) x
  GROUP BY tfr_type, to_route_alpha, to_bus_route_desc, yearmo, peak
), transfers AS (
  SELECT DISTINCT ON (tfr_type, tfr_to, yearmo, peak, avg_transfers) *
  FROM (SELECT *, CAST(s AS DOUBLE) / d AS avg_transfers FROM xparts) x
)
SELECT t.tfr_type, t.tfr_to, t.yearmo, t.peak, t.avg_transfers, b.avg_boardings,
  CAST(CASE WHEN (t.d * b.s) = 0 THEN NULL ELSE sign(t.s * b.d) * sign(t.d * b.s) * ((2 * 100 * abs(t.s * b.d) + abs(t.d * b.s)) // (2 * abs(t.d * b.s))) / 100.0 END AS DOUBLE) AS tfr_share
FROM transfers t LEFT JOIN boardings b
  ON t.yearmo = b.yearmo AND t.peak = b.peak AND t.tfr_to = b.station_route
))
UNION ALL SELECT 'transfer_totals', (SELECT count(*) FROM (WITH rows AS (
  SELECT tfr_type, to_rail_station AS tfr_to_name, to_mstn_id AS tfr_to, yearmo,
    CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END AS peak, trans_count
  FROM xfers_b2r WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
  UNION ALL
  SELECT tfr_type, to_bus_route_desc, CAST(to_bus_route_number AS VARCHAR), yearmo,
    CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END, trans_count
  FROM xfers_r2b WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
  UNION ALL
  SELECT tfr_type, to_bus_route_desc, CASE
    WHEN to_route_alpha IS NOT NULL THEN to_route_alpha
    WHEN to_bus_route_desc LIKE '#%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 2 >= 1
        THEN substr(to_bus_route_desc, 2, instr(to_bus_route_desc, '-') - 2) END
    WHEN to_bus_route_desc LIKE 'Route #%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 8 >= 1
        THEN substr(to_bus_route_desc, 8, instr(to_bus_route_desc, '-') - 8) END
    WHEN to_bus_route_desc LIKE 'Route %' THEN substr(to_bus_route_desc, instr(to_bus_route_desc, ' '))
    WHEN to_bus_route_desc LIKE '%:%' THEN CASE WHEN instr(to_bus_route_desc, ':') - 1 >= 1
        THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, ':') - 1) END
    WHEN to_bus_route_desc LIKE '%-%' THEN CASE WHEN instr(to_bus_route_desc, '-') - 1 >= 1
        THEN substr(to_bus_route_desc, 1, instr(to_bus_route_desc, '-') - 1) END
  END, yearmo,
    CASE WHEN period_desc IN ('AM Peak', 'PM Peak') THEN 'Peak' ELSE 'Off Peak' END, trans_count
  FROM xfers_b2b WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
), totals AS (
  SELECT tfr_type, tfr_to_name, tfr_to, yearmo, peak, CAST(sum(trans_count) AS BIGINT) AS transfers
  FROM rows GROUP BY tfr_type, tfr_to_name, tfr_to, yearmo, peak
)
SELECT * FROM totals))
