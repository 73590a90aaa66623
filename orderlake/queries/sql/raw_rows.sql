-- The raw order rows of the history, which have no upload_id, and of the follow-up sheets.
SELECT * FROM purchase_orders
UNION ALL BY NAME
SELECT * FROM order_updates
