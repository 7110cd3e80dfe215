with events as (
  select distinct event_id, date_year_month, period_desc as period, place_id, route, svc_date, i_event_time
  from bus_movement join hour_period on hour(i_event_time) = period_hour
  where date_service_type = 'Weekday' and date_holiday = 'No' and route is not null
    and period_desc in ('AM Peak', 'PM Peak')
    and (svc_date between date '2019-10-02' and date '2019-10-31'
      or svc_date between date '2021-09-06' and date '2021-10-17')
), gaps as (
  select *, (epoch_us(i_event_time) - epoch_us(lag(i_event_time) over (
      partition by place_id, route, svc_date, period order by i_event_time))) / 60e6 as gap
  from events
)
select date_year_month, period, place_id as reg_id, route, count(*) as visits, avg(gap) as avg_headway,
  max(gap) as longest_gap, case when sum(gap) > 0 then sum(gap * gap) / (2 * sum(gap)) end as avg_wait
from gaps group by all
