-- uses: enriched_rows, dim_supplier, dim_product, dim_warehouse
SELECT *
FROM (
    SELECT DISTINCT upload_id, sheet_row, order_id, supplier_id, product_id, warehouse_id,
           CASE WHEN supplier_id IS NULL THEN 'missing'
                WHEN to_json([supplier_id, supplier_name, supplier_country]) IN
                     (SELECT to_json([supplier_id, supplier_name, supplier_country]) FROM dim_supplier) THEN 'ok'
                WHEN supplier_id IN (SELECT supplier_id FROM dim_supplier) THEN 'mismatch'
                ELSE 'unknown' END AS supplier_check,
           CASE WHEN product_id IS NULL THEN 'missing'
                WHEN to_json([product_id, product_name, category]) IN
                     (SELECT to_json([product_id, product_name, category]) FROM dim_product) THEN 'ok'
                WHEN product_id IN (SELECT product_id FROM dim_product) THEN 'mismatch'
                ELSE 'unknown' END AS product_check,
           CASE WHEN warehouse_id IS NULL THEN 'missing'
                WHEN to_json([warehouse_id, warehouse_city]) IN
                     (SELECT to_json([warehouse_id, warehouse_city]) FROM dim_warehouse) THEN 'ok'
                WHEN warehouse_id IN (SELECT warehouse_id FROM dim_warehouse) THEN 'mismatch'
                ELSE 'unknown' END AS warehouse_check
    FROM enriched_rows
    WHERE upload_id IS NOT NULL
)
WHERE supplier_check <> 'ok' OR product_check <> 'ok' OR warehouse_check <> 'ok'
