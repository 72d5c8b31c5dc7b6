WITH {reductions},
e AS (
    SELECT *, coalesce(is_radius_reduction = 1, false) AS red,
           lag(coalesce(is_radius_reduction = 1, false)) OVER (PARTITION BY delivery_area_id ORDER BY event_started_timestamp) AS prev_red
    FROM r WHERE NOT is_frontfill
),
g AS (
    SELECT *, sum(CASE WHEN red AND NOT coalesce(prev_red, false) THEN 1 ELSE 0 END)
                 OVER (PARTITION BY delivery_area_id ORDER BY event_started_timestamp ROWS UNBOUNDED PRECEDING) AS grp
    FROM e
)
SELECT delivery_area_id, min(event_started_timestamp) AS period_start,
       arg_max_null(event_ended_timestamp, event_started_timestamp) AS period_end, count(*) AS event_count,
       date_diff('minute', min(event_started_timestamp), arg_max_null(event_ended_timestamp, event_started_timestamp)) AS duration_minutes
FROM g WHERE red GROUP BY delivery_area_id, grp
