-- uses: order_lines
SELECT order_id, product_id, order_date, actual_delivery, date_issue
FROM order_lines
