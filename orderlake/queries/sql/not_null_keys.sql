-- uses: combined_silver_rows
SELECT unnest(['supplier_id', 'product_id', 'warehouse_id']) AS field_name,
       count(*) - unnest([count(supplier_id), count(product_id), count(warehouse_id)]) AS null_rows
FROM combined_silver_rows
