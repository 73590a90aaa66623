-- uses: silver_rows
SELECT min(moment)::DATE AS first_day, max(moment)::DATE AS last_day
FROM (SELECT unnest([order_date, expected_delivery, actual_delivery]) AS moment FROM silver_rows)
