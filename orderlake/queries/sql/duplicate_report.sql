-- uses: clean_orders
SELECT rows_before, rows_after, rows_before - rows_after AS rows_removed, rows_before - distinct_rows AS exact_copies,
       distinct_rows - rows_after AS respelled_copies
FROM (
    SELECT (SELECT count(*) FROM purchase_orders) AS rows_before,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS distinct_rows,
           (SELECT count(*) FROM clean_orders) AS rows_after
)
