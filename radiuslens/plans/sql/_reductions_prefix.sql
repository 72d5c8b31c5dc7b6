{runs},
d AS (
    SELECT delivery_area_id, dflt AS default_delivery_radius, run_start AS event_started,
           coalesce(run_end, last_event + INTERVAL 1 MONTH) AS event_ended
    FROM runs
),
r AS (
    SELECT e.delivery_area_id, d.default_delivery_radius, e.ts AS event_started_timestamp, e.te AS event_ended_timestamp,
           date_diff('minute', e.ts, e.te) / 60.0 AS event_duration,
           CASE WHEN d.default_delivery_radius IS NULL THEN NULL
                WHEN e.radius < d.default_delivery_radius THEN 1 ELSE 0 END AS is_radius_reduction,
           false AS is_frontfill
    FROM ev e LEFT JOIN d ON d.delivery_area_id = e.delivery_area_id AND d.event_started <= e.ts AND e.ts < d.event_ended
    UNION ALL
    SELECT l.delivery_area_id, d.default_delivery_radius, l.last_ts, l.last_ts + INTERVAL 1 MONTH, 0.0, 0, true
    FROM (SELECT delivery_area_id, max(ts) AS last_ts FROM clean GROUP BY delivery_area_id) l
    JOIN (SELECT *, row_number() OVER (PARTITION BY delivery_area_id ORDER BY event_started DESC) AS rn FROM d) d
      ON d.delivery_area_id = l.delivery_area_id AND d.rn = 1
)
