WITH {mart}
SELECT purchase_id, time_received, time_delivered, end_amount_with_vat_eur, dropoff_distance_straight_line_metres,
       delivery_area_id
FROM p
