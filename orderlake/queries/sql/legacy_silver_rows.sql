-- Silver, without lineage, under the legacy rules.
-- uses: respelled_rows
SELECT
    *,
    (quantity_received > quantity_ordered) IS TRUE AS quantity_issue,
    (unit_cost <= 0) IS TRUE AS invalid_unit_cost,
    (shipping_cost < 0) IS TRUE AS invalid_shipping_cost,
    (actual_delivery < order_date) IS TRUE AS date_issue,
    (actual_delivery > expected_delivery) IS TRUE AS is_delayed,
    false AS supplier_missing,
    false AS warehouse_missing,
    false AS product_missing,
    (inspection_status = 'Rejection' AND defect_count = 0) IS TRUE AS defect_mismatch,
    inspection_status = 'Rejected' AS inspection_failed,
    quantity_issue OR invalid_unit_cost OR invalid_shipping_cost OR date_issue OR is_delayed OR defect_mismatch
        OR inspection_failed AS has_quality_issue,
    floor((epoch(actual_delivery) - epoch(expected_delivery)) / 86400)::BIGINT AS delivery_delay_days,
    floor((epoch(actual_delivery) - epoch(order_date)) / 86400)::BIGINT AS lead_time_days,
    (quantity_received * unit_cost::DECIMAL(38, 4))::DECIMAL(38, 4) AS procurement_cost,
    (procurement_cost + shipping_cost)::DECIMAL(38, 4) AS total_cost
FROM (
    SELECT DISTINCT
        order_id, order_date, expected_delivery, actual_delivery,
        supplier_id, coalesce(supplier_name, 'Nan') AS supplier_name, supplier_country,
        product_id, coalesce(COLUMNS(['product_name', 'category']), 'Nan'),
        warehouse_id, coalesce(warehouse_city, 'Nan') AS warehouse_city,
        quantity_ordered, quantity_received, unit_cost, shipping_cost, defect_count,
        coalesce(COLUMNS(['carrier', 'transport_mode', 'order_status', 'payment_terms', 'buyer_name', 'priority',
                          'inspection_status', 'remarks']), 'Nan')
    FROM respelled_rows
    WHERE upload_id IS NULL
)
