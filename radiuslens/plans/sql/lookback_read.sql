WITH c AS (
    SELECT (max(event_started_timestamp)::DATE - 1)::TIMESTAMP AS cutoff
    FROM delivery_radius_log WHERE ingested_at < TIMESTAMP '2025-05-01 00:00:00'
)
SELECT l.* FROM delivery_radius_log l, c WHERE c.cutoff IS NULL OR l.event_started_timestamp >= c.cutoff
