WITH {runs}
SELECT delivery_area_id, dflt AS default_delivery_radius, run_start AS event_started,
       coalesce(run_end, greatest(TIMESTAMP '2025-06-01 00:00:00', last_event)) AS event_ended
FROM runs
