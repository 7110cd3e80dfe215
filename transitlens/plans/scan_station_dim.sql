SELECT * FROM station_dim
