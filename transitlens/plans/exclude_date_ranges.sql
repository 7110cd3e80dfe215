SELECT * FROM rail_ridership
WHERE dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
  AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
