WITH {runs}
SELECT delivery_area_id, dflt AS default_delivery_radius, run_start AS event_started, run_end AS event_ended FROM runs
UNION ALL
SELECT delivery_area_id, dflt, NULL::TIMESTAMP, run_start + INTERVAL 1 MONTH FROM runs WHERE run_end IS NULL
