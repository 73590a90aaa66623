-- Builds the whole state of every day.
-- uses: silver_rows
WITH days AS (
    SELECT DISTINCT uploaded_at::DATE AS as_of_day FROM order_updates
), winners AS (
    SELECT DISTINCT * EXCLUDE (sheet_row)
    FROM days JOIN enriched_rows ON uploaded_at::DATE <= as_of_day AND order_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY as_of_day, order_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
), stored AS (
    SELECT * FROM days, silver_rows
), states AS (
    SELECT *, true AS stands FROM winners
    UNION ALL BY NAME SELECT *, true AS stands FROM stored ANTI JOIN winners USING (as_of_day, order_id)
    UNION ALL BY NAME SELECT *, false AS stands FROM stored
)
SELECT as_of_day, strftime(order_date, '%Y-%m') AS order_month, count(*) FILTER (stands) AS row_count,
       count(DISTINCT order_id) FILTER (stands) AS total_orders,
       count(*) FILTER (stands AND has_quality_issue) AS quality_issue_orders,
       coalesce(sum(procurement_cost) FILTER (stands), 0) AS spend,
       spend - coalesce(sum(procurement_cost) FILTER (NOT stands), 0) AS restated_spend
FROM states
WHERE order_date IS NOT NULL
GROUP BY as_of_day, order_month
