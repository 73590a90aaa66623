-- uses: silver_rows, winning_rows
WITH both_sides AS (
    SELECT * EXCLUDE (is_new), bool_or(NOT is_new) AS before, bool_or(is_new) AS after
    FROM (SELECT *, false AS is_new FROM silver_rows UNION ALL SELECT * EXCLUDE (upload_id), true FROM winning_rows)
    GROUP BY ALL
)
SELECT order_id,
       CASE WHEN NOT bool_or(before) THEN 'new' WHEN bool_and(before AND after) THEN 'unchanged'
           ELSE 'changed' END AS change_type,
       versions, upload_id, count(*) FILTER (before) AS rows_before, count(*) FILTER (after) AS rows_after,
       coalesce(sum(total_cost) FILTER (before), 0) AS cost_before,
       coalesce(sum(total_cost) FILTER (after), 0) AS cost_after
FROM both_sides
JOIN (SELECT order_id, count(DISTINCT (uploaded_at, upload_id)) AS versions FROM order_updates
    GROUP BY ALL) USING (order_id)
JOIN (SELECT DISTINCT order_id, upload_id FROM winning_rows) USING (order_id)
GROUP BY order_id, versions, upload_id
