-- uses: silver_rows
SELECT supplier_id, count(*) AS total_orders, count(*) FILTER (gaps = 0) AS judged_orders,
       count(*) FILTER (gaps + late = 0) AS on_time_orders, count(*) FILTER (gaps + short = 0) AS in_full_orders,
       count(*) FILTER (gaps + late + short = 0) AS otif_orders, otif_orders / nullif(judged_orders, 0) AS otif_rate
FROM (
    SELECT supplier_id, order_id,
           count(*) FILTER (delivery_delay_days IS NULL OR quantity_ordered IS NULL OR quantity_received IS NULL)
               AS gaps,
           count(*) FILTER (is_delayed) AS late,
           count(*) FILTER (quantity_received < quantity_ordered) AS short
    FROM silver_rows
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
GROUP BY supplier_id
