WITH n AS (
  SELECT place_id, place_name, count(*) AS c FROM bus_movement GROUP BY place_id, place_name
), m AS (
  SELECT place_id, place_name,
    row_number() OVER (PARTITION BY place_id ORDER BY c DESC, place_name) AS rn
  FROM n WHERE place_name IS NOT NULL
)
SELECT n.place_id, count(n.place_name) AS names, CAST(sum(n.c) AS BIGINT) AS row_count,
  (SELECT m.place_name FROM m WHERE m.place_id = n.place_id AND m.rn = 1) AS main_name
FROM n GROUP BY n.place_id HAVING count(n.place_name) >= 2
