-- The key of every row of the four dimensions, as text.
-- uses: dim_supplier, dim_product, dim_warehouse, dim_date
SELECT 'dim_supplier' AS dimension, supplier_id AS key_value FROM dim_supplier
UNION ALL SELECT 'dim_product', product_id FROM dim_product
UNION ALL SELECT 'dim_warehouse', warehouse_id FROM dim_warehouse
UNION ALL SELECT 'dim_date', date_id::VARCHAR FROM dim_date
