WITH {mart}
SELECT period_start, delivery_area_id, default_delivery_radius, event_started_timestamp, is_frontfill FROM grid
