-- uses: silver_rows
SELECT * EXCLUDE (fixed, all_rows, all_issues), issue_rows * all_rows / (row_count * all_issues) AS lift
FROM (
    SELECT supplier_id, category, warehouse_id, transport_mode, carrier, priority, count(*) AS row_count,
           count(*) FILTER (has_quality_issue) AS issue_rows,
           6 - bit_count(grouping(supplier_id, category, warehouse_id, transport_mode, carrier, priority)) AS fixed,
           max(row_count) OVER () AS all_rows, max(issue_rows) OVER () AS all_issues
    FROM silver_rows
    GROUP BY CUBE (supplier_id, category, warehouse_id, transport_mode, carrier, priority)
)
WHERE fixed BETWEEN 1 AND 3
  AND fixed = list_count([supplier_id, category, warehouse_id, transport_mode, carrier, priority])
  AND row_count >= 30 AND row_count * 500 >= all_rows
  AND all_issues > 0 AND 4 * issue_rows * all_rows >= 5 * row_count * all_issues
