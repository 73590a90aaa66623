-- uses: silver_rows
SELECT DISTINCT product_id, product_name, category FROM silver_rows
