SELECT * FROM rail_ridership
