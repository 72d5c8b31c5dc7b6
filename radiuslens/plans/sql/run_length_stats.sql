WITH {runs}
SELECT delivery_area_id, count(*) AS closed_runs, count(*) FILTER (WHERE duration_minutes > 1440) AS qualifying_runs,
       min(duration_minutes) AS min_minutes, max(duration_minutes) AS max_minutes,
       sum(duration_minutes)::BIGINT AS total_minutes, sum(duration_minutes) / count(*) AS mean_minutes
FROM runs WHERE run_end IS NOT NULL GROUP BY delivery_area_id
