clean AS (
    SELECT delivery_area_id, event_started_timestamp AS ts, min(delivery_radius_meters) AS radius
    FROM delivery_radius_log
    WHERE delivery_area_id IS NOT NULL AND delivery_radius_meters IS NOT NULL AND event_started_timestamp IS NOT NULL
    GROUP BY delivery_area_id, event_started_timestamp
),
ev AS (
    SELECT *,
           lag(radius) OVER (PARTITION BY delivery_area_id ORDER BY ts) AS prev_radius,
           lead(ts) OVER (PARTITION BY delivery_area_id ORDER BY ts) AS te
    FROM clean
),
numbered AS (
    SELECT *,
           sum(CASE WHEN prev_radius IS NOT NULL AND prev_radius <> radius THEN 1 ELSE 0 END)
               OVER (PARTITION BY delivery_area_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ord
    FROM ev
),
runs0 AS (
    SELECT delivery_area_id, ord, min(radius) AS radius, min(ts) AS run_start, max(ts) AS last_event, count(*) AS event_count
    FROM numbered GROUP BY delivery_area_id, ord
),
runs1 AS (
    SELECT *, lead(run_start) OVER (PARTITION BY delivery_area_id ORDER BY ord) AS run_end FROM runs0
),
runs AS (
    SELECT *,
           date_diff('minute', run_start, run_end) AS duration_minutes,
           coalesce(date_diff('minute', run_start, run_end) > 1440, false) AS qualifies,
           last_value(CASE WHEN date_diff('minute', run_start, run_end) > 1440 THEN radius END IGNORE NULLS)
               OVER (PARTITION BY delivery_area_id ORDER BY ord ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dflt
    FROM runs1
)
