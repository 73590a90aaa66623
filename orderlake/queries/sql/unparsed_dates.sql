-- uses: usable_dates
SELECT field_name, raw_text, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM (UNPIVOT purchase_orders ON order_date, expected_delivery, actual_delivery INTO NAME field_name VALUE raw_text)
ANTI JOIN usable_dates ON text = raw_text
GROUP BY ALL
