WITH {runs},
x AS (SELECT *, lag(dflt) OVER (PARTITION BY delivery_area_id ORDER BY run_start) AS prev FROM runs)
SELECT delivery_area_id, run_start AS changed_at, prev AS previous_default, dflt AS new_default
FROM x WHERE dflt IS NOT NULL AND (prev IS NULL OR prev <> dflt)
