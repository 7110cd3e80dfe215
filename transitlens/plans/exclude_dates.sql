SELECT * FROM rail_ridership WHERE dateday <> DATE '2019-10-01'
