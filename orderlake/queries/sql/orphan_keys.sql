-- uses: update_silver_rows, dimension_keys
SELECT dimension, key_value, count(*) AS row_count, coalesce(sum(total_cost), 0) AS total_cost
FROM (
    SELECT unnest(['dim_supplier', 'dim_product', 'dim_warehouse', 'dim_date']) AS dimension,
           unnest([supplier_id, product_id, warehouse_id, strftime(order_date, '%Y%m%d')]) AS key_value,
           total_cost
    FROM update_silver_rows
)
ANTI JOIN dimension_keys USING (dimension, key_value)
WHERE key_value IS NOT NULL
GROUP BY ALL
