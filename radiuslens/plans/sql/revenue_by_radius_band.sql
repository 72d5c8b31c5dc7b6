WITH {mart},
force AS (
    SELECT delivery_area_id, floor(radius / 1000)::BIGINT * 1000 AS radius_band, date_trunc('minute', ts) AS s,
           date_trunc('minute', coalesce(lead(ts) OVER (PARTITION BY delivery_area_id ORDER BY ts),
                                         (SELECT max(period_end) FROM hourly_periods))) AS e
    FROM clean
),
mins AS (
    SELECT h.period_start, f.delivery_area_id, f.radius_band,
           sum(date_diff('minute', greatest(f.s, h.period_start), least(f.e, h.period_start + INTERVAL 1 HOUR))) AS mins
    FROM h JOIN force f ON f.s < h.period_start + INTERVAL 1 HOUR AND f.e > h.period_start AND f.e > f.s
    GROUP BY ALL
),
sales AS (
    SELECT h.period_start, p.delivery_area_id,
           floor((SELECT arg_max(c.radius, c.ts) FROM clean c
                   WHERE c.delivery_area_id = p.delivery_area_id AND c.ts <= p.time_received) / 1000)::BIGINT * 1000 AS radius_band,
           coalesce(p.end_amount_with_vat_eur::DECIMAL(18,2), 0) AS amount
    FROM p JOIN h ON date_trunc('hour', p.time_received) = h.period_start
    WHERE p.delivery_area_id IS NOT NULL
),
both_sides AS (
    SELECT period_start, delivery_area_id, radius_band, mins, 0 AS n, 0 AS amount FROM mins
    UNION ALL
    SELECT period_start, delivery_area_id, radius_band, 0, 1, amount FROM sales
)
SELECT period_start, delivery_area_id, radius_band, sum(mins)::BIGINT AS minutes_in_force,
       sum(n)::BIGINT AS purchase_count, sum(amount)::DOUBLE AS revenue
FROM both_sides GROUP BY period_start, delivery_area_id, radius_band
