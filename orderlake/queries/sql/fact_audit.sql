-- uses: order_lines
SELECT
    count(*) AS fact_rows,
    count(DISTINCT order_id) AS unique_order_ids,
    count(*) - count(DISTINCT [order_id]) AS duplicate_order_ids,
    count(*) - count(supplier_id) AS null_supplier_id,
    count(*) - count(product_id) AS null_product_id,
    count(*) - count(warehouse_id) AS null_warehouse_id,
    count(*) - count(order_date) AS null_order_date,
    count(*) - count(date_id) AS null_date_id,
    coalesce(sum(quantity_ordered), 0)::BIGINT AS total_quantity_ordered,
    coalesce(sum(quantity_received), 0)::BIGINT AS total_quantity_received,
    coalesce(sum(procurement_cost), 0) AS total_procurement_cost,
    coalesce(sum(shipping_cost), 0) AS total_shipping_cost,
    coalesce(sum(total_cost), 0) AS total_cost,
    coalesce(sum(defect_count), 0)::BIGINT AS total_defects,
    count(*) FILTER (has_quality_issue) AS quality_issue_rows
FROM order_lines
