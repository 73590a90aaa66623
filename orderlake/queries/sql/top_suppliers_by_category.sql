-- uses: silver_rows
SELECT order_year, category,
       row_number() OVER (PARTITION BY order_year, category ORDER BY spend DESC, supplier_id) AS ranking,
       supplier_id, spend, total_orders,
       coalesce(spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY order_year, category), 0), 0) AS spend_share
FROM (
    SELECT year(order_date)::INT AS order_year, category, supplier_id, coalesce(sum(procurement_cost), 0) AS spend,
           count(DISTINCT order_id) AS total_orders
    FROM silver_rows
    WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
QUALIFY ranking <= 5
