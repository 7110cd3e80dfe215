SELECT g.mstn_id AS id, g.name, n.name_rr, g.name_short, g.display_name, g.alpha_cd,
  g.x_coord, g.y_coord, upper(n.name_rr) <> g.name AS names_differ
FROM station_geo g LEFT JOIN station_names n ON n.id = g.mstn_id
