WITH {runs},
d AS (
    SELECT delivery_area_id, dflt AS default_delivery_radius, run_start AS event_started, run_end AS event_ended FROM runs
    UNION ALL
    SELECT delivery_area_id, dflt, NULL::TIMESTAMP, run_start + INTERVAL 1 MONTH FROM runs WHERE run_end IS NULL
),
m AS (
    SELECT e.*, d.default_delivery_radius AS dflt, d.event_started AS dstart
    FROM ev e LEFT JOIN d
      ON d.delivery_area_id = e.delivery_area_id AND d.event_started <= e.ts AND e.te <= d.event_ended
),
pick AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_area_id ORDER BY dstart DESC NULLS LAST, ts DESC) AS rn FROM m
)
SELECT delivery_area_id, dflt AS default_delivery_radius, ts AS event_started_timestamp, te AS event_ended_timestamp,
       date_diff('minute', ts, te) // 24 AS event_duration,
       CASE WHEN dflt IS NULL THEN NULL WHEN radius < dflt THEN 1 ELSE 0 END AS is_radius_reduction,
       false AS is_frontfill
FROM m
UNION ALL
SELECT delivery_area_id, dflt, te, ts + INTERVAL 1 MONTH, 0, 0, true FROM pick WHERE rn = 1
