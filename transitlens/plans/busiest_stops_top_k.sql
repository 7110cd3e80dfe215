WITH h AS (
  SELECT b.*, tp.period_desc AS period
  FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
  WHERE date_service_type = 'Weekday' AND date_holiday = 'No'
    AND (svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31'
      OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
      OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17')
), g AS (
  SELECT date_year_month, place_id,
    CAST(sum(ons) AS DOUBLE) / count(DISTINCT svc_date) AS avg_boardings
  FROM h
  GROUP BY date_year_month, period, place_id, route_id, route, i_stop_sequence, place_name
  HAVING period IN ('AM Peak', 'PM Peak')
), s AS (
  SELECT date_year_month, place_id AS reg_id, sum(avg_boardings) AS peak_boardings
  FROM g GROUP BY date_year_month, place_id
  HAVING sum(avg_boardings) IS NOT NULL
), r AS (
  SELECT *, rank() OVER (PARTITION BY date_year_month ORDER BY peak_boardings DESC) AS rank FROM s
)
SELECT date_year_month, reg_id, peak_boardings, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10
