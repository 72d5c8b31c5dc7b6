WITH {runs}
SELECT delivery_area_id, ord::BIGINT AS run_ordinal, radius AS delivery_radius_meters, run_start, run_end,
       duration_minutes, event_count, qualifies
FROM runs
