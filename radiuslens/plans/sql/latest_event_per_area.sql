WITH {runs}
SELECT delivery_area_id, arg_max(radius, ts) AS delivery_radius_meters, max(ts) AS event_started_timestamp,
       count(*) AS event_count
FROM clean GROUP BY delivery_area_id
