WITH {mart}
SELECT h.period_start, p.delivery_area_id, sum(coalesce(p.end_amount_with_vat_eur::DECIMAL(18,2), 0))::DOUBLE AS revenue,
       count(*) AS purchase_count
FROM h JOIN p ON date_trunc('hour', p.time_delivered) = h.period_start
WHERE p.delivery_area_id IS NOT NULL
GROUP BY h.period_start, p.delivery_area_id
