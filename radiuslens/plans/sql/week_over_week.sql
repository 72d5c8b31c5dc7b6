WITH {mart}
SELECT a.period_start, a.delivery_area_id, (a.rev - b.rev)::DOUBLE AS revenue_wow_variation,
       a.cnt - b.cnt AS purchase_count_wow_variation
FROM rev a LEFT JOIN rev b ON b.delivery_area_id = a.delivery_area_id AND b.period_start = a.period_start - INTERVAL 7 DAY
