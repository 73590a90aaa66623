-- uses: kpi_measures
SELECT member AS transport_mode, total_orders, total_quantity_ordered, total_quantity_received, total_shipping_cost,
       total_cost, avg_delivery_delay_days, avg_lead_time_days, total_defects, quality_issue_orders, fulfillment_rate
FROM kpi_measures
WHERE axis = 'transport' AND NOT merged
