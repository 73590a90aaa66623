-- uses: member_statements, merged_silver_rows
WITH sources AS (
    SELECT upload_id, row_number() OVER (ORDER BY uploaded_at, upload_id) AS turn
    FROM (SELECT DISTINCT uploaded_at, upload_id FROM order_updates)
), openings AS (
    SELECT * REPLACE (coalesce(turn, 0) AS turn)
    FROM member_statements LEFT JOIN sources USING (upload_id)
    QUALIFY [member_name, member_detail] IS DISTINCT FROM
        lag([member_name, member_detail]) OVER (PARTITION BY dimension, key_value ORDER BY coalesce(turn, 0))
), versions AS (
    SELECT *, row_number() OVER in_order AS version, lead(uploaded_at) OVER in_order AS valid_to,
           lead(turn) OVER in_order AS next_turn
    FROM openings
    WINDOW in_order AS (PARTITION BY dimension, key_value ORDER BY turn)
), used AS (
    SELECT unnest(['dim_supplier', 'dim_product', 'dim_warehouse']) AS used_dimension,
           unnest([supplier_id, product_id, warehouse_id]) AS used_key, coalesce(turn, 0) AS used_turn,
           total_cost AS cost
    FROM merged_silver_rows LEFT JOIN sources USING (upload_id)
)
SELECT dimension, key_value, version, member_name, member_detail, upload_id, uploaded_at AS valid_from, valid_to,
       next_turn IS NULL AS is_current, count(used_key) AS row_count, coalesce(sum(cost), 0) AS total_cost
FROM versions LEFT JOIN used ON used_dimension = dimension AND used_key = key_value
    AND used_turn >= turn AND used_turn < coalesce(next_turn, 9223372036854775807)
GROUP BY ALL
