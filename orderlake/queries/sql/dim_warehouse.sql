-- uses: silver_rows
SELECT DISTINCT warehouse_id, warehouse_city FROM silver_rows
