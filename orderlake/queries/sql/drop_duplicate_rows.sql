SELECT DISTINCT * FROM purchase_orders
