WITH {mart}
SELECT isodow(period_start)::INTEGER AS weekday, hour(period_start)::INTEGER AS hour_of_day,
       sum(mins)::BIGINT AS reduction_minutes, count(*) AS area_hours, count(DISTINCT delivery_area_id) AS areas
FROM red GROUP BY 1, 2
