-- uses: combined_silver_rows
SELECT *, count(*) AS row_count, count(*) OVER (PARTITION BY dimension, key_value) AS variants
FROM (
    SELECT unnest(['dim_supplier', 'dim_product', 'dim_warehouse']) AS dimension,
           unnest([supplier_id, product_id, warehouse_id]) AS key_value,
           unnest([supplier_name, product_name, warehouse_city]) AS member_name,
           unnest([supplier_country, category, NULL]) AS member_detail
    FROM combined_silver_rows
)
GROUP BY dimension, key_value, member_name, member_detail
QUALIFY variants > 1
