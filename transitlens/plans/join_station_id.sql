SELECT a.*, b.id FROM rail_ridership a LEFT JOIN station_dim b ON b.name_od = a.station
