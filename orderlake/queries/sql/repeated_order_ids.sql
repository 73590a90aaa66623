-- uses: order_lines
SELECT order_id, count(*) AS row_count, count(DISTINCT product_id) AS products,
       count(DISTINCT supplier_id) AS suppliers,
       count(DISTINCT date_id) AS order_days, count(product_id) - products AS repeated_product_rows,
       coalesce(sum(total_cost), 0) AS total_cost
FROM order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING row_count > 1
