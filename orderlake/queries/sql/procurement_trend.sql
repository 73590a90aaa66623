-- uses: order_lines, dim_date
SELECT year, quarter, month, month_name, coalesce(sum(procurement_cost), 0) AS total_procurement_cost
FROM order_lines JOIN dim_date USING (date_id)
GROUP BY ALL
