-- uses: enriched_rows
WITH sheets AS (
    SELECT *,
           count(DISTINCT (supplier_name, supplier_country))
               OVER (PARTITION BY upload_id, supplier_id) > 1 AS supplier_varies,
           count(DISTINCT (product_name, category)) OVER (PARTITION BY upload_id, product_id) > 1 AS product_varies,
           count(DISTINCT [warehouse_city]) OVER (PARTITION BY upload_id, warehouse_id) > 1 AS warehouse_varies
    FROM (SELECT DISTINCT * EXCLUDE (uploaded_at, sheet_row) FROM enriched_rows WHERE upload_id IS NOT NULL)
)
SELECT
    upload_id,
    count(*) AS silver_rows,
    count(*) - count(supplier_id) AS null_supplier_ids,
    count(*) - count(product_id) AS null_product_ids,
    count(*) - count(warehouse_id) AS null_warehouse_ids,
    CASE WHEN null_supplier_ids > 0 THEN 'supplier_id' WHEN null_product_ids > 0 THEN 'product_id'
         WHEN null_warehouse_ids > 0 THEN 'warehouse_id' END AS first_null_key,
    count(DISTINCT [supplier_id]) FILTER (supplier_varies) AS conflicting_suppliers,
    count(DISTINCT [product_id]) FILTER (product_varies) AS conflicting_products,
    count(DISTINCT [warehouse_id]) FILTER (warehouse_varies) AS conflicting_warehouses,
    first_null_key IS NULL AND conflicting_suppliers + conflicting_products + conflicting_warehouses = 0 AS passed
FROM sheets
GROUP BY upload_id
