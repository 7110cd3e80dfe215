SELECT 'rail' AS source, yearmo, count(DISTINCT dateday) AS days FROM rail_ridership
  WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31' GROUP BY yearmo
UNION ALL
SELECT 'bus', date_year_month, count(DISTINCT svc_date) FROM bus_movement WHERE (date_service_type = 'Weekday' AND date_holiday = 'No'
       AND svc_date BETWEEN DATE '2019-10-02' AND DATE '2019-10-31')
    OR svc_date BETWEEN DATE '2021-09-06' AND DATE '2021-09-30'
    OR svc_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-17'
  GROUP BY date_year_month
UNION ALL
SELECT 'b2r', yearmo, count(DISTINCT dateday) FROM xfers_b2r WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31' GROUP BY yearmo
UNION ALL
SELECT 'r2b', yearmo, count(DISTINCT dateday) FROM xfers_r2b WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31' GROUP BY yearmo
UNION ALL
SELECT 'b2b', yearmo, count(DISTINCT dateday) FROM xfers_b2b WHERE date_day_type = 'Weekday' AND date_holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31' GROUP BY yearmo
