-- uses: order_lines
SELECT axis, axis_value, coalesce(sum(quantity_ordered), 0)::BIGINT AS total_quantity_ordered,
       coalesce(sum(quantity_received), 0)::BIGINT AS total_quantity_received,
       coalesce(total_quantity_received / nullif(total_quantity_ordered, 0), 0) AS fulfillment_rate
FROM (
    SELECT *, unnest(['order_month', 'category', 'warehouse_id', 'supplier_id']) AS axis,
           unnest([order_month, category, warehouse_id, supplier_id]) AS axis_value
    FROM order_lines
)
GROUP BY axis, axis_value
