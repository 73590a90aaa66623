-- uses: silver_rows, date_spine
WITH open_days AS (
    SELECT warehouse_id, expected_delivery::DATE AS due, quantity_ordered, 1 AS line,
           unnest(range(order_date::DATE, coalesce(actual_delivery::DATE, (SELECT max(date) + 1 FROM date_spine)),
                        INTERVAL 1 DAY))::DATE AS backlog_day
    FROM silver_rows
    WHERE order_status IS DISTINCT FROM 'Cancelled'
),
all_days AS (
    SELECT warehouse_id, unnest((SELECT list(date) FROM date_spine)) AS backlog_day
    FROM (SELECT DISTINCT warehouse_id FROM silver_rows)
)
SELECT warehouse_id, backlog_day, count(line) AS open_rows, count(*) FILTER (due < backlog_day) AS overdue_rows,
       coalesce(sum(quantity_ordered), 0)::BIGINT AS open_quantity
FROM (SELECT * FROM open_days UNION ALL BY NAME SELECT * FROM all_days)
GROUP BY warehouse_id, backlog_day
