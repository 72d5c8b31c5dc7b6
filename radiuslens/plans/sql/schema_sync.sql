WITH {mart}
SELECT purchase_id, time_received, time_delivered, end_amount_with_vat_eur, delivery_area_id, NULL::DOUBLE AS tip_amount_eur
FROM p
