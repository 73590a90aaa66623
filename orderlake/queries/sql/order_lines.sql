-- The Silver rows with the keys and the rate that Gold derives from them.
-- uses: silver_rows
SELECT
    *,
    strftime(order_date, '%Y%m%d')::BIGINT AS date_id,
    strftime(order_date, '%Y-%m') AS order_month,
    coalesce(defect_count / nullif(quantity_received, 0), 0) + 0 AS defect_rate
FROM silver_rows
