-- uses: gold_refresh, upload_gate_report, member_statements
WITH accepted AS (
    SELECT upload_id FROM upload_gate_report WHERE passed
), winners AS (
    SELECT DISTINCT * EXCLUDE (upload_id, uploaded_at, sheet_row)
    FROM enriched_rows SEMI JOIN accepted USING (upload_id)
    WHERE order_id IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY uploaded_at DESC, upload_id DESC) = 1
), merged AS (
    SELECT * FROM silver_rows ANTI JOIN winners USING (order_id) UNION ALL SELECT * FROM winners
), members AS (
    SELECT DISTINCT dimension, key_value FROM member_statements WHERE upload_id IS NULL OR upload_id IN (FROM accepted)
), unmatched AS (
    FROM (
        SELECT unnest(['dim_supplier', 'dim_product', 'dim_warehouse']) AS dimension,
               unnest([supplier_id, product_id, warehouse_id]) AS key_value
        FROM merged
    ) ANTI JOIN members USING (dimension, key_value)
), sizes (table_name, row_count, total_cost, unmatched_rows) AS (
    SELECT unnest(['silver_orders', 'fact_procurement', 'agg_supplier_performance', 'agg_warehouse_performance',
                   'agg_transport_performance']),
           unnest([count(*), count(*), count(DISTINCT [supplier_id]), count(DISTINCT [warehouse_id]),
                   count(DISTINCT [transport_mode])]),
           coalesce(sum(total_cost), 0), NULL
    FROM merged
    UNION ALL
    SELECT 'agg_monthly_procurement', count(DISTINCT strftime(order_date, '%Y-%m')), coalesce(sum(total_cost), 0), NULL
    FROM merged WHERE order_date IS NOT NULL
    UNION ALL
    SELECT 'dim_date', coalesce(max(day) - min(day) + 1, 0), NULL, 0
    FROM (SELECT unnest([order_date, expected_delivery, actual_delivery])::DATE AS day FROM merged)
    UNION ALL
    SELECT name, (SELECT count(*) FROM members WHERE dimension = name), NULL,
           (SELECT count(*) FROM unmatched WHERE dimension = name)
    FROM unnest(['dim_supplier', 'dim_product', 'dim_warehouse']) AS names (name)
)
SELECT table_name, gold_refresh.row_count AS rows_before, sizes.row_count, sizes.total_cost, unmatched_rows,
       table_name = 'silver_orders' OR NOT EXISTS (FROM unmatched) AS published,
       (SELECT count(*) FROM accepted) AS accepted_sheets,
       (SELECT count(*) FROM upload_gate_report WHERE NOT passed) AS rejected_sheets
FROM sizes JOIN gold_refresh USING (table_name)
