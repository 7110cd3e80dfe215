SELECT date_year_month, CAST(hour(i_event_time) AS INTEGER) AS hour, count(*) AS events,
  CAST(sum(ons) AS BIGINT) AS ons
FROM bus_movement b
WHERE ((date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17')
  AND NOT EXISTS (SELECT 1 FROM hour_period tp WHERE tp.period_hour = hour(b.i_event_time))
GROUP BY date_year_month, hour(i_event_time)
