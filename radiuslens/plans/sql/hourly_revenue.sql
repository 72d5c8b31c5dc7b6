WITH {mart}
SELECT period_start, delivery_area_id, rev::DOUBLE AS revenue, cnt AS purchase_count FROM rev
