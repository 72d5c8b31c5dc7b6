SELECT DISTINCT event_started_timestamp, event_started_timestamp + INTERVAL 1 MONTH AS plus_one_month
FROM delivery_radius_log WHERE event_started_timestamp IS NOT NULL
