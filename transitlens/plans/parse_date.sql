SELECT DISTINCT strftime(dateday, '%Y-%m-%d') AS text, dateday AS parsed FROM rail_ridership
