-- uses: silver_rows
SELECT count(DISTINCT order_id) AS total_orders, coalesce(sum(total_cost), 0) AS total_cost,
       sum(delivery_delay_days) / count(delivery_delay_days) AS avg_delivery_delay_days,
       coalesce(100 * count(*) FILTER (has_quality_issue) / nullif(total_orders, 0), 0) AS quality_issue_pct
FROM silver_rows
