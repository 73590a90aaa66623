-- uses: kpi_measures
SELECT member AS warehouse_id, total_orders, total_quantity_ordered, total_quantity_received, total_cost,
       total_shipping_cost, total_defects, avg_defect_rate, avg_delivery_delay_days, quality_issue_orders,
       fulfillment_rate
FROM kpi_measures
WHERE axis = 'warehouse' AND NOT merged
