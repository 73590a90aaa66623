-- uses: fact_audit
SELECT fact_rows AS row_count, unique_order_ids AS unique_keys, duplicate_order_ids AS repeat_rows FROM fact_audit
