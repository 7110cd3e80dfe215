SELECT yearmo, station, count(*) AS row_count,
  count(*) FILTER (WHERE entry_cnt IS NULL OR transfer_cnt IS NULL) AS incomplete,
  CAST(sum(entry_cnt) FILTER (WHERE transfer_cnt IS NULL AND entry_cnt IS NOT NULL) AS BIGINT) AS entries_lost,
  CAST(sum(transfer_cnt) FILTER (WHERE entry_cnt IS NULL AND transfer_cnt IS NOT NULL) AS BIGINT) AS transfers_lost
FROM rail_ridership
WHERE servicetype = 'Weekday' AND holiday = 'No' AND yearmo IN (201910, 202109, 202110)
    AND dateday <> DATE '2019-10-01'
    AND dateday NOT BETWEEN DATE '2021-09-01' AND DATE '2021-09-05'
    AND dateday NOT BETWEEN DATE '2021-10-18' AND DATE '2021-10-31'
GROUP BY yearmo, station
HAVING count(*) FILTER (WHERE entry_cnt IS NULL OR transfer_cnt IS NULL) > 0
