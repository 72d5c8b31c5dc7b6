WITH {runs}
SELECT delivery_area_id, ts AS event_started_timestamp, radius AS delivery_radius_meters, prev_radius AS previous_radius,
       (CASE WHEN prev_radius IS NOT NULL AND prev_radius <> radius THEN 1 ELSE 0 END)::INTEGER AS is_change
FROM ev
