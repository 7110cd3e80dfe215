SELECT svc_date, date_year_month, date_holiday, date_service_type,
  strftime(i_event_time, '%H') AS hh24, place_id AS reg_id, route_id, route, i_stop_sequence,
  place_name, ons, offs
FROM bus_movement
