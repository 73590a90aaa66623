-- uses: silver_rows
SELECT order_id, order_date, total_cost FROM silver_rows WHERE order_date IS NOT NULL
