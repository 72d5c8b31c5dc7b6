WITH {runs_until}
SELECT delivery_area_id, radius AS delivery_radius_meters, run_start,
       date_diff('minute', run_start, TIMESTAMP '2025-05-15 12:00:00') AS age_minutes, dflt AS default_in_force,
       1441 - date_diff('minute', run_start, TIMESTAMP '2025-05-15 12:00:00') AS minutes_to_default
FROM runs
WHERE run_end IS NULL
  AND date_diff('minute', run_start, TIMESTAMP '2025-05-15 12:00:00') BETWEEN 1200 AND 1440
  AND (dflt IS NULL OR dflt <> radius)
