-- uses: silver_rows
SELECT DISTINCT supplier_id, supplier_name, supplier_country FROM silver_rows
