-- uses: supplier_figures
SELECT supplier_id, supplier_name, quality_issue_orders,
       row_number() OVER (ORDER BY quality_issue_orders DESC, supplier_id NULLS LAST) AS ranking
FROM supplier_figures
