-- uses: order_lines
SELECT order_id, product_id, inspection_status, inspection_failed
FROM order_lines
