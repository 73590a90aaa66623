-- uses: silver_rows, gold_dimensions, gold_aggregations
SELECT *, table_name = 'silver_orders' OR (
    (SELECT bool_and(published) FROM gold_dimensions)
    AND NOT EXISTS (FROM silver_rows WHERE supplier_id IS NULL OR product_id IS NULL OR warehouse_id IS NULL)
) AS published
FROM (
    SELECT unnest(['silver_orders', 'fact_procurement']) AS table_name, count(*) AS row_count,
           coalesce(sum(total_cost), 0) AS total_cost
    FROM silver_rows
    UNION ALL SELECT table_name, row_count, NULL FROM gold_dimensions
    UNION ALL SELECT table_name, row_count, total_cost FROM gold_aggregations
)
