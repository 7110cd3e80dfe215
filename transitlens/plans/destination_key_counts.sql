WITH t AS (
SELECT 'b2r' AS kind, tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_mstn_id AS dest_code, to_rail_station AS dest_name,
  CAST(NULL AS INTEGER) AS dest_number FROM xfers_b2r
UNION ALL
SELECT 'r2b', tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_route_alpha, to_bus_route_desc, to_bus_route_number FROM xfers_r2b
UNION ALL
SELECT 'b2b', tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_route_alpha, to_bus_route_desc, to_bus_route_number FROM xfers_b2b
)
SELECT kind, count(*) FILTER (WHERE dest_code IS NULL) AS null_keys, count(dest_code) AS non_null_keys,
  count(DISTINCT dest_code) AS distinct_keys
FROM t GROUP BY kind
