WITH {mart},
a AS (SELECT DISTINCT delivery_area_id FROM r WHERE is_radius_reduction = 1),
e AS (SELECT delivery_area_id, sum(mins) AS ev FROM red GROUP BY 1),
mm AS (SELECT delivery_area_id, sum(mins) AS mm FROM m WHERE delivery_area_id IS NOT NULL GROUP BY 1)
SELECT a.delivery_area_id, coalesce(e.ev, 0)::BIGINT AS event_minutes, coalesce(mm.mm, 0)::DOUBLE AS mart_minutes,
       (coalesce(e.ev, 0) - coalesce(mm.mm, 0))::DOUBLE AS lost_minutes
FROM a LEFT JOIN e USING (delivery_area_id) LEFT JOIN mm USING (delivery_area_id)
