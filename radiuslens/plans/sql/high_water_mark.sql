SELECT 'delivery_radius_log' AS source, max(event_started_timestamp) AS high_water,
       (max(event_started_timestamp)::DATE - 1)::TIMESTAMP AS cutoff
FROM delivery_radius_log
UNION ALL
SELECT 'purchases', max(time_received), (max(time_received)::DATE - 1)::TIMESTAMP FROM purchases
