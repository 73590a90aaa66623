-- uses: dated_rows
SELECT order_id, product_id, typed.order_date AS raw_order_date, typed.expected_delivery AS raw_expected_delivery,
       typed.actual_delivery AS raw_actual_delivery, order_date, expected_delivery, actual_delivery
FROM dated_rows
WHERE upload_id IS NULL
