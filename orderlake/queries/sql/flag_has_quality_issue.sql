-- uses: order_lines
SELECT order_id, product_id, quantity_issue, invalid_unit_cost, invalid_shipping_cost, date_issue, is_delayed,
       supplier_missing, product_missing, defect_mismatch, inspection_failed, has_quality_issue
FROM order_lines
