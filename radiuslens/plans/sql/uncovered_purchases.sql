WITH {mart}
SELECT p.purchase_id, p.delivery_area_id, p.time_received, p.end_amount_with_vat_eur,
       CASE WHEN p.delivery_area_id IS NULL THEN 'null_area'
            WHEN p.delivery_area_id NOT IN (SELECT delivery_area_id FROM clean) THEN 'unknown_area'
            WHEN p.time_received IS NULL OR date_trunc('hour', p.time_received) NOT IN (SELECT period_start FROM h) THEN 'outside_calendar'
            ELSE 'not_covered' END AS reason
FROM p
WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.delivery_area_id = p.delivery_area_id
                   AND g.period_start = date_trunc('hour', p.time_received))
