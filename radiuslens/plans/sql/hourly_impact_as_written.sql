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
),
r AS (
    SELECT delivery_area_id, dflt AS default_delivery_radius, ts AS event_started_timestamp, te AS event_ended_timestamp,
           date_diff('minute', ts, te) // 24 AS event_duration,
           CASE WHEN dflt IS NULL THEN NULL WHEN radius < dflt THEN 1 ELSE 0 END AS is_radius_reduction
    FROM m
    UNION ALL
    SELECT delivery_area_id, dflt, te, ts + INTERVAL 1 MONTH, 0, 0 FROM pick WHERE rn = 1
),
hp AS (
    SELECT h.period_start, r.delivery_area_id, r.default_delivery_radius, r.event_duration, r.is_radius_reduction
    FROM hourly_periods h LEFT JOIN r
      ON date_trunc('hour', r.event_started_timestamp + INTERVAL 30 MINUTE) <= h.period_start
     AND h.period_start < date_trunc('hour', r.event_ended_timestamp + INTERVAL 30 MINUTE)
),
j AS (
    SELECT hp.*, p.purchase_id, p.end_amount_with_vat_eur
    FROM hp LEFT JOIN purchases p
      ON p.delivery_area_id = hp.delivery_area_id
     AND hp.period_start <= p.time_received AND p.time_received <= hp.period_start + INTERVAL 1 HOUR
),
g AS (
    SELECT period_start, delivery_area_id, default_delivery_radius,
           sum(coalesce(end_amount_with_vat_eur::DECIMAL(18,2), 0)) AS rev, count(purchase_id) AS cnt,
           sum(CASE WHEN is_radius_reduction = 1 THEN event_duration ELSE 0 END) AS dur, sum(is_radius_reduction) AS n
    FROM j GROUP BY period_start, delivery_area_id, default_delivery_radius
)
SELECT md5(CAST(g.period_start AS VARCHAR) || '-' || coalesce(g.delivery_area_id, '_dbt_utils_surrogate_key_null_'))
           AS delivery_area_per_hour_id,
       g.period_start, g.delivery_area_id, g.default_delivery_radius,
       g.rev::DOUBLE AS revenue, g.cnt::BIGINT AS purchase_count, g.dur::BIGINT AS reduction_duration,
       g.n::BIGINT AS reduction_count,
       (g.rev - w.rev)::DOUBLE AS revenue_wow_variation, (g.cnt - w.cnt)::BIGINT AS purchase_count_wow_variation,
       (g.dur - w.dur)::BIGINT AS reduction_duration_wow_variation, (g.n - w.n)::BIGINT AS reduction_count_wow_variation
FROM g LEFT JOIN g w ON w.delivery_area_id = g.delivery_area_id AND w.period_start = g.period_start - INTERVAL 7 DAY
