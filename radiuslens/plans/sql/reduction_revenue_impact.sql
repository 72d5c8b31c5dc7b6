WITH {mart}
SELECT delivery_area_id, count(*) AS reduced_hours, sum(rev)::DOUBLE AS revenue, count(rev_wow) AS compared_hours,
       sum(rev_wow)::DOUBLE AS revenue_wow_sum, sum(mins) / 60.0 AS reduction_hours
FROM mw WHERE delivery_area_id IS NOT NULL AND n > 0 GROUP BY delivery_area_id
