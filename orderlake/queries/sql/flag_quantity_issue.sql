-- uses: order_lines
SELECT order_id, product_id, quantity_ordered, quantity_received, quantity_issue
FROM order_lines
