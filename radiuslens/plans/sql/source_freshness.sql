SELECT 'delivery_radius_log' AS source,
       max(event_started_timestamp) FILTER (WHERE event_started_timestamp <= TIMESTAMP '2025-06-01') AS newest_event,
       max(ingested_at) FILTER (WHERE ingested_at <= TIMESTAMP '2025-06-01') AS newest_arrival,
       epoch(TIMESTAMP '2025-06-01' - max(event_started_timestamp) FILTER (WHERE event_started_timestamp <= TIMESTAMP '2025-06-01')) / 3600.0 AS hours_since_event,
       count(*) FILTER (WHERE ingested_at > TIMESTAMP '2025-06-01') AS rows_after_as_of
FROM delivery_radius_log
UNION ALL
SELECT 'purchases',
       max(time_received) FILTER (WHERE time_received <= TIMESTAMP '2025-06-01'),
       max(ingested_at) FILTER (WHERE ingested_at <= TIMESTAMP '2025-06-01'),
       epoch(TIMESTAMP '2025-06-01' - max(time_received) FILTER (WHERE time_received <= TIMESTAMP '2025-06-01')) / 3600.0,
       count(*) FILTER (WHERE ingested_at > TIMESTAMP '2025-06-01')
FROM purchases
UNION ALL
SELECT 'purchase_updates',
       max(time_received) FILTER (WHERE time_received <= TIMESTAMP '2025-06-01'),
       max(updated_at) FILTER (WHERE updated_at <= TIMESTAMP '2025-06-01'),
       epoch(TIMESTAMP '2025-06-01' - max(time_received) FILTER (WHERE time_received <= TIMESTAMP '2025-06-01')) / 3600.0,
       count(*) FILTER (WHERE updated_at > TIMESTAMP '2025-06-01')
FROM purchase_updates
