-- uses: order_lines
SELECT order_id, product_id, inspection_status, defect_count, defect_mismatch
FROM order_lines
