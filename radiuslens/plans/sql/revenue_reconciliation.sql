WITH {mart},
u AS (
    SELECT p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.delivery_area_id = p.delivery_area_id
                                         AND g.period_start = date_trunc('hour', p.time_received))
),
t AS (SELECT time_received::DATE AS day, sum(coalesce(end_amount_with_vat_eur::DECIMAL(18,2), 0)) AS total
      FROM p WHERE time_received IS NOT NULL GROUP BY 1),
mm AS (SELECT period_start::DATE AS day, sum(rev) AS mart FROM m GROUP BY 1),
l AS (SELECT time_received::DATE AS day, sum(coalesce(end_amount_with_vat_eur::DECIMAL(18,2), 0)) AS lost
      FROM u WHERE time_received IS NOT NULL GROUP BY 1)
SELECT t.day, t.total::DOUBLE AS total_revenue, coalesce(mm.mart, 0)::DOUBLE AS mart_revenue,
       coalesce(l.lost, 0)::DOUBLE AS uncovered_revenue, t.total = coalesce(mm.mart, 0) + coalesce(l.lost, 0) AS balanced
FROM t LEFT JOIN mm ON mm.day = t.day LEFT JOIN l ON l.day = t.day
