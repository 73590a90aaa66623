-- uses: silver_rows
SELECT supplier_country, warehouse_city, transport_mode, carrier, count(*) AS row_count,
       count(delivery_delay_days) AS measured_rows,
       count(*) FILTER (is_delayed) / nullif(measured_rows, 0) AS late_share,
       median(lead_time_days) FILTER (lead_time_days >= 0) AS median_lead_time_days,
       CASE WHEN sum(quantity_received) > 0 THEN sum(shipping_cost)::DOUBLE / sum(quantity_received) END
           AS shipping_per_unit
FROM silver_rows
GROUP BY supplier_country, warehouse_city, transport_mode, carrier
