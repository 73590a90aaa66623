-- uses: order_lines
SELECT order_id, product_id, procurement_cost, shipping_cost, total_cost
FROM order_lines
