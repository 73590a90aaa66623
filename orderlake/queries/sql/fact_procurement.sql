-- uses: order_lines
SELECT order_id, order_date, date_id, supplier_id, product_id, warehouse_id, quantity_ordered, quantity_received,
       unit_cost, procurement_cost, shipping_cost, total_cost, expected_delivery, actual_delivery, delivery_delay_days,
       lead_time_days, defect_count, defect_rate, transport_mode, order_status, priority, has_quality_issue
FROM order_lines
