-- uses: order_lines
SELECT order_id, product_id, shipping_cost, invalid_shipping_cost
FROM order_lines
