SELECT 'xfers_b2r' AS source, tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_rail_station AS dest_name,
  CAST(NULL AS INTEGER) AS dest_number FROM xfers_b2r WHERE to_mstn_id IS NULL
UNION ALL
SELECT 'xfers_r2b', tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_bus_route_desc, to_bus_route_number FROM xfers_r2b WHERE to_route_alpha IS NULL
UNION ALL
SELECT 'xfers_b2b', tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_bus_route_desc, to_bus_route_number FROM xfers_b2b WHERE to_route_alpha IS NULL
