-- uses: order_lines
SELECT order_id, order_date, order_month FROM order_lines WHERE order_date IS NOT NULL
