-- uses: cleaned_rows
SELECT order_id, product_id, typed.warehouse_city AS raw_warehouse_city, warehouse_city FROM cleaned_rows
WHERE upload_id IS NULL
