-- uses: silver_rows
SELECT
    coalesce(nullif(concat_ws(',',
        CASE WHEN grouping(order_year) = 0 THEN 'order_year' END,
        CASE WHEN grouping(category) = 0 THEN 'category' END,
        CASE WHEN grouping(warehouse_id) = 0 THEN 'warehouse_id' END,
        CASE WHEN grouping(transport_mode) = 0 THEN 'transport_mode' END), ''), 'all') AS grouped_by,
    order_year, category, warehouse_id, transport_mode,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(total_cost), 0) AS total_cost,
    sum(delivery_delay_days) / count(delivery_delay_days) AS avg_delivery_delay_days,
    coalesce(100 * count(*) FILTER (has_quality_issue) / nullif(total_orders, 0), 0) AS quality_issue_pct
FROM (SELECT *, year(order_date)::INT AS order_year FROM silver_rows)
GROUP BY CUBE (order_year, category, warehouse_id, transport_mode)
