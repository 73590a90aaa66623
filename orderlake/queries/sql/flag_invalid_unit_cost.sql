-- uses: order_lines
SELECT order_id, product_id, unit_cost, invalid_unit_cost
FROM order_lines
