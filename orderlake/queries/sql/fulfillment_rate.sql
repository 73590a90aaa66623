-- uses: agg_supplier_performance
SELECT supplier_id, total_quantity_ordered, total_quantity_received, fulfillment_rate FROM agg_supplier_performance
