-- Every cleaned row with its flags and measures, repeats included.
-- uses: cleaned_rows
SELECT
    * EXCLUDE (typed),
    (quantity_received > quantity_ordered) IS TRUE AS quantity_issue,
    (unit_cost <= 0) IS TRUE AS invalid_unit_cost,
    (shipping_cost < 0) IS TRUE AS invalid_shipping_cost,
    (actual_delivery < order_date) IS TRUE AS date_issue,
    (actual_delivery > expected_delivery) IS TRUE AS is_delayed,
    supplier_name IS NULL AS supplier_missing,
    warehouse_city IS NULL AS warehouse_missing,
    product_name IS NULL AS product_missing,
    (inspection_status = 'Rejected' AND defect_count = 0) IS TRUE AS defect_mismatch,
    inspection_status = 'Rejected' AS inspection_failed,
    quantity_issue OR invalid_unit_cost OR invalid_shipping_cost OR date_issue OR is_delayed OR supplier_missing
        OR product_missing OR defect_mismatch OR inspection_failed AS has_quality_issue,
    floor((epoch(actual_delivery) - epoch(expected_delivery)) / 86400)::BIGINT AS delivery_delay_days,
    floor((epoch(actual_delivery) - epoch(order_date)) / 86400)::BIGINT AS lead_time_days,
    (quantity_received * unit_cost::DECIMAL(38, 4))::DECIMAL(38, 4) AS procurement_cost,
    (procurement_cost + shipping_cost)::DECIMAL(38, 4) AS total_cost
FROM cleaned_rows
