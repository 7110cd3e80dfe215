WITH h AS (
  SELECT b.*, tp.period_desc AS period
  FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
  WHERE (date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17'
), rep AS (
  SELECT date_year_month, period, place_id AS reg_id, route_id, route, i_stop_sequence, place_name,
    CAST(sum(ons) AS DOUBLE) / count(DISTINCT svc_date) AS avg_boardings,
    CAST(sum(offs) AS DOUBLE) / count(DISTINCT svc_date) AS avg_alightings
  FROM h
  GROUP BY date_year_month, date_holiday, period, place_id, route_id, route, i_stop_sequence, place_name
  HAVING period IN ('AM Peak', 'PM Peak')
)
SELECT rep.*, g.x_coord, g.y_coord FROM rep LEFT JOIN stop_geo g ON g.reg_id = rep.reg_id
