-- uses: order_lines
SELECT order_id, product_id, supplier_id, supplier_missing
FROM order_lines
