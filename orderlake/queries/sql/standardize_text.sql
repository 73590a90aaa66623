-- uses: titled_rows
SELECT order_id, product_id, supplier_name, product_name, category, warehouse_city, carrier, transport_mode,
       order_status,
       payment_terms, buyer_name, priority, inspection_status, remarks
FROM titled_rows
WHERE upload_id IS NULL
