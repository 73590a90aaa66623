-- uses: silver_rows
SELECT transport_mode, count(delivery_delay_days) AS measured_rows,
       sum(delivery_delay_days) / measured_rows AS avg_delivery_delay_days,
       row_number() OVER (ORDER BY avg_delivery_delay_days DESC NULLS LAST, transport_mode NULLS LAST) AS ranking
FROM silver_rows
GROUP BY transport_mode
