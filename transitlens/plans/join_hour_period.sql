SELECT b.*, tp.period_desc AS period
FROM bus_movement b LEFT JOIN hour_period tp ON tp.period_hour = hour(b.i_event_time)
