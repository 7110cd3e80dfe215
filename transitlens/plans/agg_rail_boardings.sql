SELECT yearmo, station, CAST(sum(entry_cnt + transfer_cnt) AS BIGINT) AS boardings
FROM rail_ridership GROUP BY yearmo, station
