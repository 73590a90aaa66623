-- uses: dated_rows, order_lines
WITH bronze AS (
    SELECT strftime(order_date, '%Y-%m') AS bronze_month, count(*) AS bronze_rows
    FROM dated_rows
    WHERE upload_id IS NULL
    GROUP BY ALL
)
SELECT
    order_month,
    bronze_rows,
    bronze_rows - count(*) AS removed_rows,
    count(*) AS fact_rows,
    coalesce(sum(procurement_cost), 0) AS total_procurement_cost,
    sum(shipping_cost) AS total_shipping_cost,
    count(*) - count(procurement_cost) AS uncosted_rows,
    coalesce(sum(shipping_cost) FILTER (procurement_cost IS NULL), 0) AS uncosted_shipping,
    coalesce(sum(total_cost), 0) AS total_cost
FROM order_lines JOIN bronze ON bronze_month IS NOT DISTINCT FROM order_month
GROUP BY order_month, bronze_rows
