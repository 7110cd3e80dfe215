SELECT * FROM rail_ridership WHERE yearmo IN (201910, 202109, 202110)
