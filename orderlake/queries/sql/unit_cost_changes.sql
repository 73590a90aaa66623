-- uses: silver_rows
SELECT *, (unit_cost - previous_unit_cost)::DOUBLE / previous_unit_cost AS price_change
FROM (
    SELECT *, lag(order_day) OVER purchases AS previous_day, lag(unit_cost) OVER purchases AS previous_unit_cost
    FROM (
        SELECT supplier_id, product_id, order_date::DATE AS order_day, max(unit_cost) AS unit_cost
        FROM silver_rows
        WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL AND unit_cost > 0
        GROUP BY ALL
    )
    WINDOW purchases AS (PARTITION BY supplier_id, product_id ORDER BY order_day)
)
WHERE unit_cost <> previous_unit_cost
