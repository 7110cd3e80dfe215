with trips as (select distinct reg_id, stop_sequence, route, pattern_id from sched_stops),
lacking as (
  select distinct place_id, i_stop_sequence, route, route_id from bus_movement where route is null or route_id is null
), found as (
  select l.*, case when count(distinct t.route) = 1 then min(t.route) end as only_route,
    case when count(distinct t.pattern_id) = 1 then min(t.pattern_id) end as only_pattern
  from lacking l join trips t on t.reg_id = l.place_id
    and (l.i_stop_sequence is null or l.i_stop_sequence = t.stop_sequence)
    and (l.route is null or l.route = t.route) and (l.route_id is null or l.route_id = t.pattern_id)
  group by all
)
select b.event_id, b.svc_date, b.date_year_month, b.date_holiday, b.date_service_type, b.i_event_time, b.place_id,
  b.place_name, coalesce(b.route_id, only_pattern) as route_id, coalesce(b.route, only_route) as route,
  b.i_stop_sequence, b.ons, b.offs, b.loaded_at,
  case when b.route is not null then 'given' when only_route is not null then 'schedule' else 'none' end as route_source
from bus_movement b left join found f on b.place_id = f.place_id
  and b.i_stop_sequence is not distinct from f.i_stop_sequence and b.route is not distinct from f.route
  and b.route_id is not distinct from f.route_id and (b.route is null or b.route_id is null)
