-- uses: order_lines
SELECT order_id, product_id, expected_delivery, actual_delivery, delivery_delay_days
FROM order_lines
