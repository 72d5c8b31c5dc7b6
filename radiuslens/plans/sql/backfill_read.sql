WITH c AS (
    SELECT least((max(event_started_timestamp)::DATE - 1)::TIMESTAMP, TIMESTAMP '2025-04-15 00:00:00') AS cutoff,
           max(event_started_timestamp) IS NULL AS empty
    FROM delivery_radius_log WHERE ingested_at < TIMESTAMP '2025-05-01 00:00:00'
)
SELECT l.* FROM delivery_radius_log l, c WHERE c.empty OR l.event_started_timestamp >= c.cutoff
