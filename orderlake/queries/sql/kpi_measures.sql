-- Every KPI measure along each of the four axes, for the history as it is and as merged with the follow-up sheets.
-- uses: silver_rows, merged_silver_rows
SELECT
    merged,
    axis,
    member,
    count(DISTINCT order_id) AS total_orders,
    coalesce(sum(quantity_ordered), 0)::BIGINT AS total_quantity_ordered,
    coalesce(sum(quantity_received), 0)::BIGINT AS total_quantity_received,
    coalesce(sum(procurement_cost), 0) AS total_procurement_cost,
    coalesce(sum(shipping_cost), 0) AS total_shipping_cost,
    coalesce(sum(total_cost), 0) AS total_cost,
    coalesce(sum(defect_count), 0)::BIGINT AS total_defects,
    favg(coalesce(defect_count / nullif(quantity_received, 0), 0)) AS avg_defect_rate,
    sum(delivery_delay_days) / count(delivery_delay_days) AS avg_delivery_delay_days,
    sum(lead_time_days) / count(lead_time_days) AS avg_lead_time_days,
    count(*) FILTER (has_quality_issue) AS quality_issue_orders,
    coalesce(total_quantity_received / nullif(total_quantity_ordered, 0), 0) AS fulfillment_rate,
    coalesce(quality_issue_orders / nullif(total_orders, 0), 0) AS quality_issue_rate
FROM (
    SELECT *,
           unnest(['supplier', 'warehouse', 'month', 'transport']) AS axis,
           unnest([supplier_id, warehouse_id, strftime(order_date, '%Y-%m'), transport_mode]) AS member
    FROM (SELECT *, false AS merged FROM silver_rows UNION ALL BY NAME SELECT *, true AS merged FROM merged_silver_rows)
)
WHERE axis <> 'month' OR member IS NOT NULL
GROUP BY merged, axis, member
