-- uses: order_lines
SELECT order_id, product_id, warehouse_id, warehouse_missing
FROM order_lines
