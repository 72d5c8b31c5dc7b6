{reductions},
h AS (SELECT period_start FROM hourly_periods),
cov AS (
    SELECT h.period_start, r.delivery_area_id, r.default_delivery_radius, r.event_started_timestamp, r.is_frontfill
    FROM h JOIN r
      ON r.event_ended_timestamp IS NOT NULL
     AND date_trunc('hour', r.event_started_timestamp + INTERVAL 30 MINUTE) <= h.period_start
     AND h.period_start < date_trunc('hour', r.event_ended_timestamp + INTERVAL 30 MINUTE)
),
grid AS (
    SELECT period_start, delivery_area_id, default_delivery_radius, event_started_timestamp, is_frontfill FROM cov
    UNION ALL
    SELECT period_start, NULL, NULL, NULL, NULL FROM h WHERE period_start NOT IN (SELECT period_start FROM cov)
),
p AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY purchase_id
            ORDER BY ingested_at DESC NULLS LAST, end_amount_with_vat_eur DESC NULLS LAST,
                     time_received DESC NULLS LAST, time_delivered DESC NULLS LAST,
                     dropoff_distance_straight_line_metres DESC NULLS LAST, delivery_area_id DESC NULLS LAST) AS rn
        FROM purchases WHERE purchase_id IS NOT NULL
    ) WHERE rn = 1
),
rev AS (
    SELECT h.period_start, p.delivery_area_id,
           sum(coalesce(p.end_amount_with_vat_eur::DECIMAL(18,2), 0)) AS rev, count(p.purchase_id) AS cnt
    FROM p JOIN h ON date_trunc('hour', p.time_received) = h.period_start
    WHERE p.delivery_area_id IS NOT NULL
    GROUP BY h.period_start, p.delivery_area_id
),
red AS (
    SELECT h.period_start, r.delivery_area_id,
           sum(date_diff('minute',
                         greatest(date_trunc('minute', r.event_started_timestamp), h.period_start),
                         least(date_trunc('minute', r.event_ended_timestamp), h.period_start + INTERVAL 1 HOUR))) AS mins,
           count(*) AS n
    FROM h JOIN r
      ON r.is_radius_reduction = 1 AND r.event_ended_timestamp IS NOT NULL
     AND date_trunc('minute', r.event_started_timestamp) < h.period_start + INTERVAL 1 HOUR
     AND date_trunc('minute', r.event_ended_timestamp) > h.period_start
    GROUP BY h.period_start, r.delivery_area_id
)
,
m AS (
    SELECT g.period_start, g.delivery_area_id, g.default_delivery_radius,
           coalesce(rev.rev, 0) AS rev, coalesce(rev.cnt, 0) AS cnt,
           coalesce(red.mins, 0) AS mins, coalesce(red.n, 0) AS n
    FROM grid g
    LEFT JOIN rev ON rev.period_start = g.period_start AND rev.delivery_area_id = g.delivery_area_id
    LEFT JOIN red ON red.period_start = g.period_start AND red.delivery_area_id = g.delivery_area_id
),
mw AS (
    SELECT m.*, m.rev - w.rev AS rev_wow
    FROM m LEFT JOIN m w ON w.delivery_area_id = m.delivery_area_id AND w.period_start = m.period_start - INTERVAL 7 DAY
)
