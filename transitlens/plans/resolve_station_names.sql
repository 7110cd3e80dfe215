with counts as (
  select station, count(*) as row_count, trim(regexp_replace(upper(station), '[ -]+', ' ', 'g')) as plain
  from rail_ridership group by station
), known as (
  select id, trim(regexp_replace(upper(name), '[ -]+', ' ', 'g')) as name from (
    select id, name_od as name from station_dim union all select mstn_id, name from station_geo
    union all select id, name_rr from station_names)
), pairs as (
  select station, id, levenshtein(plain, name)::int as edits from counts cross join known
), best as (
  select station, min(id) as id, min(edits) as edits from pairs p
  where edits <= 2 and edits = (select min(edits) from pairs q where q.station = p.station)
  group by station having count(distinct id) = 1
)
select c.station, coalesce(d.id, b.id) as id,
  case when d.id is not null then 'exact' when b.id is not null then 'near' else 'none' end as match,
  case when d.id is not null then 0 else b.edits end as edits, row_count
from counts c left join station_dim d on c.station = d.name_od left join best b on c.station = b.station
