-- uses: silver_rows
SELECT DISTINCT
    supplier_id,
    order_date::DATE AS order_day,
    count(*) OVER period AS period_rows,
    count(*) FILTER (has_quality_issue) OVER period AS issue_rows,
    issue_rows / period_rows AS issue_share,
    sum(delivery_delay_days) OVER period / count(delivery_delay_days) OVER period AS avg_delivery_delay_days
FROM silver_rows
WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL
WINDOW period AS (PARTITION BY supplier_id ORDER BY order_date::DATE RANGE INTERVAL 89 DAYS PRECEDING)
