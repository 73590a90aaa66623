-- uses: order_lines
SELECT category, favg(defect_rate) AS avg_defect_rate, coalesce(sum(defect_count), 0)::BIGINT AS total_defects,
       coalesce(sum(quantity_received), 0)::BIGINT AS total_quantity_received,
       coalesce(total_defects / nullif(total_quantity_received, 0), 0) AS weighted_defect_rate,
       row_number() OVER (ORDER BY round(avg_defect_rate, 9) DESC, category NULLS LAST) AS ranking
FROM order_lines
GROUP BY category
