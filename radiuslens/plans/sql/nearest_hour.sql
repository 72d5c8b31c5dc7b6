SELECT DISTINCT event_started_timestamp, date_trunc('hour', event_started_timestamp + INTERVAL 30 MINUTE) AS rounded
FROM delivery_radius_log WHERE event_started_timestamp IS NOT NULL
