select concat_ws(',', case when grouping(date_year_month) = 0 then 'date_year_month' end,
    case when grouping(period_desc) = 0 then 'period' end, case when grouping(route) = 0 then 'route' end,
    case when grouping(place_id) = 0 then 'place_id' end) as grouped_by,
  date_year_month, period_desc as period, route, place_id, sum(ons)::bigint as boardings, count(*) as events
from bus_movement left join hour_period on hour(i_event_time) = period_hour
where date_service_type = 'Weekday' and date_holiday = 'No'
  and (svc_date between date '2019-10-02' and date '2019-10-31'
    or svc_date between date '2021-09-06' and date '2021-10-17')
group by cube (date_year_month, period_desc, route, place_id)
