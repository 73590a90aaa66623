-- Each supplier's orders and flagged rows, with its name if the dimension describes it in just one way.
-- uses: silver_rows
SELECT supplier_id,
       CASE WHEN supplier_id IS NOT NULL AND count(DISTINCT (supplier_name, supplier_country)) = 1
            THEN any_value(supplier_name) END AS supplier_name,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (has_quality_issue) AS quality_issue_orders
FROM silver_rows
GROUP BY supplier_id
