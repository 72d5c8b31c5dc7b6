WITH {mart}
SELECT delivery_area_id, period_start::DATE AS day, sum(rev)::DOUBLE AS revenue, sum(cnt)::BIGINT AS purchase_count,
       sum(mins) / 60.0 AS reduction_hours, count(*) FILTER (WHERE n > 0) AS reduced_hours, count(*) AS covered_hours
FROM m WHERE delivery_area_id IS NOT NULL GROUP BY delivery_area_id, period_start::DATE
