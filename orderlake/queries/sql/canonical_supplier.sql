-- uses: cleaned_rows
SELECT order_id, product_id, typed.supplier_name AS raw_supplier_name, supplier_name FROM cleaned_rows
WHERE upload_id IS NULL
