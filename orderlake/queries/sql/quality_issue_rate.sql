-- uses: agg_supplier_performance
SELECT supplier_id, total_orders, quality_issue_orders, quality_issue_rate FROM agg_supplier_performance
