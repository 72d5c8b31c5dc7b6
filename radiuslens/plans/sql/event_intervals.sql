WITH {runs}
SELECT delivery_area_id, radius AS delivery_radius_meters, ts AS event_start, te AS event_end,
       date_diff('minute', ts, te) AS duration_minutes
FROM ev
