SELECT svc_date, date_service_type, date_holiday, count(*) AS events,
  CAST(sum(ons) AS BIGINT) AS boardings,
  coalesce(date_service_type = 'Weekday' AND date_holiday = 'No', false) AS regular
FROM bus_movement
WHERE (date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17'
GROUP BY svc_date, date_service_type, date_holiday
