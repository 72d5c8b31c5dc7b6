WITH {runs},
x AS (SELECT *, lag(dflt) OVER (PARTITION BY delivery_area_id ORDER BY run_start) AS prev FROM runs)
SELECT delivery_area_id, run_start, run_end, radius AS delivery_radius_meters, prev AS previous_default,
       duration_minutes
FROM x WHERE qualifies AND prev IS NOT NULL AND radius < prev
