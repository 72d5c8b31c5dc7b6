WITH {mart}
SELECT period_start, delivery_area_id, mins::BIGINT AS reduction_minutes, n AS reduction_count FROM red
