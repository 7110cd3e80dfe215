with named as (
  select place_id as reg_id, place_name, count(*) as n from bus_movement group by all
), usual as (
  select reg_id, place_name as name from named
  qualify row_number() over (partition by reg_id order by n desc, place_name) = 1
), days as (
  select place_id as reg_id, min(svc_date) as first_day, max(svc_date) as last_day from bus_movement group by 1
), coded as (
  select place_id as reg_id, route from bus_movement where route is not null
  union select reg_id, route from sched_stops where route is not null
), routes as (
  select reg_id, list(route order by route) as routes from coded group by 1
), stops as (
  select place_id as reg_id from bus_movement union select reg_id from sched_stops union select reg_id from stop_geo
)
select reg_id, name, x_coord, y_coord, coalesce(routes, []) as routes,
  reg_id in (select reg_id from sched_stops) as scheduled, first_day, last_day
from stops left join usual using (reg_id) left join days using (reg_id) left join routes using (reg_id)
  left join stop_geo using (reg_id)
