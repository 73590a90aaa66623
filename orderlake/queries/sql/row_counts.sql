-- uses: gold_refresh
SELECT table_name, row_count FROM gold_refresh
