WITH {reductions},
cur AS (
    SELECT delivery_area_id, arg_max(radius, ts) AS current_radius FROM clean
    WHERE ts <= TIMESTAMP '2025-04-15 12:00:00' GROUP BY delivery_area_id
)
SELECT cur.delivery_area_id, cur.current_radius, d.default_delivery_radius AS default_radius,
       CASE WHEN d.default_delivery_radius IS NULL THEN NULL
            WHEN cur.current_radius < d.default_delivery_radius THEN 1 ELSE 0 END AS is_reduced
FROM cur LEFT JOIN d ON d.delivery_area_id = cur.delivery_area_id
 AND d.event_started <= TIMESTAMP '2025-04-15 12:00:00' AND TIMESTAMP '2025-04-15 12:00:00' < d.event_ended
