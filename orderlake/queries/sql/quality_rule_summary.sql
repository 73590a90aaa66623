-- uses: order_lines
SELECT order_month, rule_name, count(*) AS checked_rows, count(*) FILTER (flagged) AS flagged_rows,
       count(*) FILTER (flagged AND flags = 1) AS sole_rows, flagged_rows / checked_rows AS flagged_share,
       coalesce(sum(total_cost) FILTER (flagged), 0) AS flagged_cost
FROM (
    UNPIVOT (
        SELECT *, list_sum([quantity_issue, invalid_unit_cost, invalid_shipping_cost, date_issue, is_delayed,
                            supplier_missing, warehouse_missing, product_missing, defect_mismatch,
                            inspection_failed]::INT[]) AS flags
        FROM order_lines
    )
    ON quantity_issue, invalid_unit_cost, invalid_shipping_cost, date_issue, is_delayed, supplier_missing,
       warehouse_missing, product_missing, defect_mismatch, inspection_failed
    INTO NAME rule_name VALUE flagged
)
GROUP BY order_month, rule_name
