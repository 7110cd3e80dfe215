SELECT 'month_mismatch' AS check_name, count(*) FILTER (WHERE date_year_month IS DISTINCT FROM year(svc_date) * 100 + month(svc_date)) AS failed_rows FROM bus_movement
UNION ALL
SELECT 'null_route' AS check_name, count(*) FILTER (WHERE route IS NULL OR route_id IS NULL) AS failed_rows FROM bus_movement
UNION ALL
SELECT 'null_counts' AS check_name, count(*) FILTER (WHERE ons IS NULL OR offs IS NULL) AS failed_rows FROM bus_movement
UNION ALL
SELECT 'negative_counts' AS check_name, count(*) FILTER (WHERE coalesce(ons < 0, false) OR coalesce(offs < 0, false)) AS failed_rows FROM bus_movement
UNION ALL
SELECT 'null_sequence' AS check_name, count(*) FILTER (WHERE i_stop_sequence IS NULL) AS failed_rows FROM bus_movement
UNION ALL
SELECT 'null_labels' AS check_name, count(*) FILTER (WHERE date_holiday IS NULL) AS failed_rows FROM bus_movement
UNION ALL
SELECT 'all_rows', count(*) FROM bus_movement
UNION ALL
SELECT 'clean_rows', count(*) FILTER (WHERE NOT ((date_year_month IS DISTINCT FROM year(svc_date) * 100 + month(svc_date)) OR (route IS NULL OR route_id IS NULL) OR (ons IS NULL OR offs IS NULL) OR (coalesce(ons < 0, false) OR coalesce(offs < 0, false)) OR (i_stop_sequence IS NULL) OR (date_holiday IS NULL))) FROM bus_movement
