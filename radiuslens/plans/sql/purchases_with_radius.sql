WITH {mart},
pa AS (
    SELECT p.purchase_id, p.time_received, p.end_amount_with_vat_eur, p.delivery_area_id,
           (SELECT arg_max(c.radius, c.ts) FROM clean c
             WHERE c.delivery_area_id = p.delivery_area_id AND c.ts <= p.time_received) AS radius_at_receipt,
           (SELECT max(d.default_delivery_radius) FROM d
             WHERE d.delivery_area_id = p.delivery_area_id AND d.event_started <= p.time_received
               AND p.time_received < d.event_ended) AS default_at_receipt
    FROM p WHERE p.delivery_area_id IS NOT NULL
)
SELECT *, CASE WHEN radius_at_receipt IS NULL OR default_at_receipt IS NULL THEN NULL
               WHEN radius_at_receipt < default_at_receipt THEN 1 ELSE 0 END AS is_reduced
FROM pa
