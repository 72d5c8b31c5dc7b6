WITH {mart},
t AS (SELECT delivery_area_id, sum(mins)::BIGINT AS total_reduction_minutes FROM red GROUP BY delivery_area_id)
SELECT (row_number() OVER (ORDER BY total_reduction_minutes DESC, delivery_area_id))::INTEGER AS rank,
       delivery_area_id, total_reduction_minutes
FROM t ORDER BY rank LIMIT 10
