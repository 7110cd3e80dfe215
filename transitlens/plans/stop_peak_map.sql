WITH h AS (
  SELECT b.*, tp.period_desc AS period
  FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
  WHERE date_service_type = 'Weekday' AND date_holiday = 'No'
    AND (svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31'
      OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
      OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17')
), g AS (
  SELECT date_year_month, period, place_id AS reg_id,
    CAST(sum(ons) AS DOUBLE) / count(DISTINCT svc_date) AS avg_boardings,
    CAST(sum(offs) AS DOUBLE) / count(DISTINCT svc_date) AS avg_alightings
  FROM h
  GROUP BY date_year_month, period, place_id
  HAVING period IN ('AM Peak', 'PM Peak')
), s AS (
  SELECT date_year_month, reg_id,
    sum(avg_boardings) FILTER (WHERE period = 'AM Peak') AS am_peak_boardings,
    sum(avg_boardings) FILTER (WHERE period = 'PM Peak') AS pm_peak_boardings,
    sum(avg_alightings) FILTER (WHERE period = 'AM Peak') AS am_peak_alightings,
    sum(avg_alightings) FILTER (WHERE period = 'PM Peak') AS pm_peak_alightings
  FROM g GROUP BY date_year_month, reg_id
)
SELECT s.*, geo.x_coord, geo.y_coord FROM s LEFT JOIN stop_geo geo ON geo.reg_id = s.reg_id
