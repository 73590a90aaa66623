-- uses: enriched_rows
SELECT uploaded_at::DATE AS upload_day, warehouse_id, count(*) AS row_count, count(DISTINCT upload_id) AS uploads,
       count(*) FILTER (has_quality_issue) AS issue_rows,
       count(*) FILTER (supplier_id IS NULL OR product_id IS NULL OR warehouse_id IS NULL) AS null_key_rows,
       count(*) FILTER (uploaded_at::DATE - order_date::DATE > 90) AS old_order_rows,
       issue_rows / row_count AS issue_share
FROM (SELECT DISTINCT * FROM enriched_rows WHERE upload_id IS NOT NULL)
GROUP BY upload_day, warehouse_id
