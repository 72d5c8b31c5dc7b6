WITH {mart},
s AS (
    SELECT p.delivery_area_id, p.end_amount_with_vat_eur,
           CASE WHEN EXISTS (SELECT 1 FROM r WHERE r.delivery_area_id = p.delivery_area_id AND r.is_radius_reduction = 1
                              AND r.event_started_timestamp <= p.time_received AND p.time_received < r.event_ended_timestamp)
                THEN 'reduced'
                WHEN EXISTS (SELECT 1 FROM r WHERE r.delivery_area_id = p.delivery_area_id AND r.event_ended_timestamp IS NOT NULL
                              AND r.event_started_timestamp <= p.time_received AND p.time_received < r.event_ended_timestamp)
                THEN 'normal' ELSE 'uncovered' END AS state
    FROM p WHERE p.delivery_area_id IS NOT NULL
)
SELECT delivery_area_id, state, count(*) AS purchase_count,
       sum(coalesce(end_amount_with_vat_eur::DECIMAL(18,2), 0))::DOUBLE AS revenue
FROM s GROUP BY delivery_area_id, state
