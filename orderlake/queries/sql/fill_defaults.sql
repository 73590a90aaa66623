SELECT order_id, product_id, coalesce(shipping_cost, 0) AS shipping_cost, coalesce(carrier, 'Unknown') AS carrier,
       coalesce(remarks, 'No Remarks') AS remarks, coalesce(inspection_status, 'Pending') AS inspection_status
FROM purchase_orders
