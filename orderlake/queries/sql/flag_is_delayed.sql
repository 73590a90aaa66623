-- uses: order_lines
SELECT order_id, product_id, expected_delivery, actual_delivery, is_delayed
FROM order_lines
