with places as (
  select 'stop' as kind, reg_id, null as mstn_id, radians(x_coord) as lon, radians(y_coord) as lat from stop_geo
  union all select 'station', null, mstn_id, radians(x_coord), radians(y_coord) from station_geo
), space as (
  select *, 6371000 * cos(lat) * cos(lon) as x, 6371000 * cos(lat) * sin(lon) as y, 6371000 * sin(lat) as z from places
), pairs as (
  select b.reg_id, s.mstn_id, sqrt((b.x - s.x) * (b.x - s.x) + (b.y - s.y) * (b.y - s.y) + (b.z - s.z) * (b.z - s.z)) as chord
  from space b, space s where b.kind = 'stop' and s.kind = 'station'
)
select reg_id, mstn_id, 2 * 6371000 * asin(least(1, chord / (2 * 6371000))) as distance_m from pairs
qualify row_number() over (partition by reg_id order by chord, mstn_id) = 1
