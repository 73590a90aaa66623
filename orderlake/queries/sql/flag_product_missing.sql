-- uses: order_lines
SELECT order_id, product_id, product_missing
FROM order_lines
