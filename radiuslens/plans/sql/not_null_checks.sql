WITH {reductions}
SELECT 'stage_radius_log' AS model, 'delivery_area_id' AS column_name, count(*) FILTER (WHERE delivery_area_id IS NULL) AS failures,
       count(*) FILTER (WHERE delivery_area_id IS NULL) = 0 AS passed FROM delivery_radius_log
UNION ALL
SELECT 'default_radius', 'delivery_area_id', count(*) FILTER (WHERE delivery_area_id IS NULL),
       count(*) FILTER (WHERE delivery_area_id IS NULL) = 0 FROM d
UNION ALL
SELECT 'reduction_events', 'delivery_area_id', count(*) FILTER (WHERE delivery_area_id IS NULL),
       count(*) FILTER (WHERE delivery_area_id IS NULL) = 0 FROM r
