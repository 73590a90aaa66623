-- uses: order_lines
SELECT order_id, product_id, order_date, date_id
FROM order_lines
