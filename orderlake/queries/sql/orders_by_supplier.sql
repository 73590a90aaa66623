-- uses: supplier_figures
SELECT supplier_id, supplier_name, total_orders,
       row_number() OVER (ORDER BY total_orders DESC, supplier_id NULLS LAST) AS ranking
FROM supplier_figures
