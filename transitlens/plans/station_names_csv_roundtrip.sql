SELECT * FROM station_names
