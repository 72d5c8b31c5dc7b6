WITH {mart}
SELECT time_received::DATE AS day, count(*) AS purchase_count, count(DISTINCT delivery_area_id) AS active_areas
FROM p WHERE delivery_area_id IS NOT NULL AND time_received IS NOT NULL GROUP BY time_received::DATE
