SELECT md5(delivery_area_id || '-' || CAST(event_started_timestamp AS VARCHAR)) AS delivery_radius_event_id,
       delivery_area_id, min(delivery_radius_meters) AS delivery_radius_meters, event_started_timestamp
FROM delivery_radius_log
WHERE delivery_area_id IS NOT NULL AND delivery_radius_meters IS NOT NULL AND event_started_timestamp IS NOT NULL
GROUP BY delivery_area_id, event_started_timestamp
