WITH e AS (
  SELECT hour(i_event_time) AS hr, count(*) AS events, CAST(sum(ons) AS BIGINT) AS ons
  FROM bus_movement WHERE date_service_type = 'Weekday' AND date_holiday = 'No'
    AND (svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31'
      OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
      OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17')
  GROUP BY hour(i_event_time)
)
SELECT lpad(CAST(hr AS VARCHAR), 2, '0') AS hh24, tp.period_desc AS period, events, ons
FROM e LEFT JOIN hour_period tp ON tp.period_hour = e.hr
