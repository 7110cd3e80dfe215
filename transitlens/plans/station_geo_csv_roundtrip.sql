SELECT * FROM station_geo
