-- uses: kpi_measures
SELECT
    table_name,
    count(total_orders) AS row_count,
    coalesce(sum(total_orders), 0)::BIGINT AS total_orders,
    coalesce(sum(total_quantity_ordered), 0)::BIGINT AS total_quantity_ordered,
    coalesce(sum(total_quantity_received), 0)::BIGINT AS total_quantity_received,
    coalesce(sum(total_shipping_cost), 0) AS total_shipping_cost,
    coalesce(sum(total_cost), 0) AS total_cost,
    coalesce(sum(total_defects), 0)::BIGINT AS total_defects,
    coalesce(sum(quality_issue_orders), 0)::BIGINT AS quality_issue_orders
FROM (VALUES ('agg_supplier_performance', 'supplier'), ('agg_warehouse_performance', 'warehouse'),
             ('agg_monthly_procurement', 'month'), ('agg_transport_performance', 'transport'))
                 AS built(table_name, axis)
LEFT JOIN (SELECT * FROM kpi_measures WHERE NOT merged) USING (axis)
GROUP BY table_name
