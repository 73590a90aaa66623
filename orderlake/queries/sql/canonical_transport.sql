-- uses: cleaned_rows
SELECT order_id, product_id, typed.transport_mode AS raw_transport_mode, transport_mode FROM cleaned_rows
WHERE upload_id IS NULL
