SELECT * FROM bus_movement
