-- What each source says about each id, unless it contradicts itself on that id.
-- uses: cleaned_rows
SELECT *
FROM (
    SELECT DISTINCT uploaded_at, upload_id,
           unnest(['dim_supplier', 'dim_product', 'dim_warehouse']) AS dimension,
           unnest([supplier_id, product_id, warehouse_id]) AS key_value,
           unnest([supplier_name, product_name, warehouse_city]) AS member_name,
           unnest([supplier_country, category, NULL]) AS member_detail
    FROM cleaned_rows
)
WHERE key_value IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY uploaded_at, upload_id, dimension, key_value) = 1
