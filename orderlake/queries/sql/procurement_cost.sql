-- uses: order_lines
SELECT order_id, product_id, quantity_received, unit_cost, procurement_cost
FROM order_lines
