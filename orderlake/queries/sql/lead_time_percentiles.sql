-- uses: silver_rows
SELECT * EXCLUDE (days), days[(50 * row_count + 99) // 100] AS p50_days, days[(90 * row_count + 99) // 100] AS p90_days,
       days[(99 * row_count + 99) // 100] AS p99_days
FROM (
    SELECT CASE WHEN grouping(supplier_id) = 0 THEN 'transport_mode,supplier_id'
           ELSE 'transport_mode' END AS grouped_by,
           transport_mode, supplier_id, count(*) AS row_count, list_sort(list(lead_time_days)) AS days
    FROM silver_rows
    WHERE lead_time_days >= 0
    GROUP BY GROUPING SETS ((transport_mode), (transport_mode, supplier_id))
)
