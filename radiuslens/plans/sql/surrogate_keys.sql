SELECT DISTINCT delivery_area_id, event_started_timestamp,
       md5(coalesce(delivery_area_id, '_dbt_utils_surrogate_key_null_') || '-' ||
           coalesce(CAST(event_started_timestamp AS VARCHAR), '_dbt_utils_surrogate_key_null_')) AS delivery_radius_event_id
FROM delivery_radius_log
