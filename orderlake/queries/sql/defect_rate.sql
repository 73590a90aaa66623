-- uses: order_lines
SELECT order_id, product_id, defect_count, quantity_received, defect_rate
FROM order_lines
