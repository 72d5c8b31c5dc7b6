SELECT 'delivery_radius_log' AS table_name, 'delivery_area_id' AS column_name, count(delivery_area_id) AS checked,
       count(*) FILTER (WHERE length(delivery_area_id) > 24) AS too_long,
       count(*) FILTER (WHERE NOT regexp_full_match(delivery_area_id, '[0-9a-f]{24}')) AS bad_format
FROM delivery_radius_log
UNION ALL
SELECT 'purchases', 'purchase_id', count(purchase_id), count(*) FILTER (WHERE length(purchase_id) > 24),
       count(*) FILTER (WHERE NOT regexp_full_match(purchase_id, '[0-9a-f]{24}')) FROM purchases
UNION ALL
SELECT 'purchases', 'delivery_area_id', count(delivery_area_id), count(*) FILTER (WHERE length(delivery_area_id) > 24),
       count(*) FILTER (WHERE NOT regexp_full_match(delivery_area_id, '[0-9a-f]{24}')) FROM purchases
UNION ALL
SELECT 'purchase_updates', 'purchase_id', count(purchase_id), count(*) FILTER (WHERE length(purchase_id) > 24),
       count(*) FILTER (WHERE NOT regexp_full_match(purchase_id, '[0-9a-f]{24}')) FROM purchase_updates
UNION ALL
SELECT 'purchase_updates', 'delivery_area_id', count(delivery_area_id), count(*) FILTER (WHERE length(delivery_area_id) > 24),
       count(*) FILTER (WHERE NOT regexp_full_match(delivery_area_id, '[0-9a-f]{24}')) FROM purchase_updates
