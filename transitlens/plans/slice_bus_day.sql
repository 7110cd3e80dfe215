SELECT * FROM bus_movement WHERE svc_date = DATE '2019-10-01'
