-- Every title-cased row with its three dates parsed.
-- uses: titled_rows, usable_dates
SELECT typed, order_id, ordered.moment AS order_date, due.moment AS expected_delivery,
       arrived.moment AS actual_delivery, supplier_id, supplier_name, supplier_country, product_id, product_name,
       category, warehouse_id, warehouse_city, quantity_ordered, quantity_received, unit_cost, shipping_cost,
       defect_count, carrier, transport_mode, order_status, payment_terms, buyer_name, priority, inspection_status,
       remarks, upload_id, uploaded_at, sheet_row
FROM titled_rows
LEFT JOIN usable_dates AS ordered ON ordered.text = titled_rows.order_date
LEFT JOIN usable_dates AS due ON due.text = titled_rows.expected_delivery
LEFT JOIN usable_dates AS arrived ON arrived.text = titled_rows.actual_delivery
