WITH {runs},
x AS (
    SELECT delivery_area_id, radius, sum(date_diff('minute', ts, te))::BIGINT AS minutes
    FROM ev WHERE te IS NOT NULL GROUP BY delivery_area_id, radius
)
SELECT delivery_area_id, radius AS delivery_radius_meters, minutes,
       CASE WHEN sum(minutes) OVER (PARTITION BY delivery_area_id) <> 0
            THEN minutes / sum(minutes) OVER (PARTITION BY delivery_area_id) END AS share
FROM x
