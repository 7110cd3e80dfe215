SELECT * FROM rail_ridership WHERE servicetype = 'Weekday' AND holiday = 'No'
