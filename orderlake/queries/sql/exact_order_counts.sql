-- The true counts that approx_order_counts estimates.
-- uses: order_lines
SELECT ['warehouse_id,order_month', 'warehouse_id', 'order_month', 'all'][grouping(warehouse_id, order_month) + 1]
       AS grouped_by,
       warehouse_id, order_month, count(*) AS row_count, count(DISTINCT order_id) AS orders,
       count(DISTINCT product_id) AS products
FROM order_lines
GROUP BY CUBE (warehouse_id, order_month)
HAVING row_count > 0
