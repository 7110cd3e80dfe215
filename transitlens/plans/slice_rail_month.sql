SELECT * FROM rail_ridership WHERE yearmo = 201910
