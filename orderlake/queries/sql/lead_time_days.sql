-- uses: order_lines
SELECT order_id, product_id, order_date, actual_delivery, lead_time_days
FROM order_lines
