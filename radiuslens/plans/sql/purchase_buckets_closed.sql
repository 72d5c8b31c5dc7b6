WITH {mart}
SELECT h.period_start, p.delivery_area_id, count(*) AS purchase_count,
       sum(coalesce(p.end_amount_with_vat_eur::DECIMAL(18,2), 0))::DOUBLE AS revenue
FROM h JOIN p ON p.time_received >= h.period_start AND p.time_received <= h.period_start + INTERVAL 1 HOUR
WHERE p.delivery_area_id IS NOT NULL
GROUP BY h.period_start, p.delivery_area_id
