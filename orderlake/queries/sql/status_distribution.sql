-- uses: silver_rows
SELECT order_status, count(DISTINCT order_id) AS total_orders,
       coalesce(total_orders / nullif(sum(total_orders) OVER (), 0), 0) AS order_share,
       row_number() OVER (ORDER BY total_orders DESC, order_status NULLS LAST) AS ranking
FROM silver_rows
GROUP BY order_status
