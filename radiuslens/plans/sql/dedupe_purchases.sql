SELECT purchase_id, time_received, time_delivered, end_amount_with_vat_eur,
       dropoff_distance_straight_line_metres, delivery_area_id, ingested_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY purchase_id
        ORDER BY ingested_at DESC NULLS LAST, end_amount_with_vat_eur DESC NULLS LAST,
                 time_received DESC NULLS LAST, time_delivered DESC NULLS LAST,
                 dropoff_distance_straight_line_metres DESC NULLS LAST, delivery_area_id DESC NULLS LAST) AS rn
    FROM purchases WHERE purchase_id IS NOT NULL
) WHERE rn = 1
