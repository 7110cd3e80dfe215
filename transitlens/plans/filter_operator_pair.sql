SELECT 'b2r' AS kind, tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_mstn_id AS dest_code, to_rail_station AS dest_name,
  CAST(NULL AS INTEGER) AS dest_number FROM xfers_b2r WHERE from_operator_id = 21 AND to_operator_id = 22
UNION ALL
SELECT 'r2b', tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_route_alpha, to_bus_route_desc, to_bus_route_number FROM xfers_r2b WHERE from_operator_id = 22 AND to_operator_id = 21
UNION ALL
SELECT 'b2b', tfr_type, yearmo, dateday, date_day_type, date_holiday, period_desc, from_operator_id, to_operator_id, trans_count, to_route_alpha, to_bus_route_desc, to_bus_route_number FROM xfers_b2b WHERE from_operator_id = 21 AND to_operator_id = 21
