-- Every parsed row with the known spellings of cities and transport modes replaced and missing freight set to 0.
-- uses: dated_rows
SELECT * REPLACE (
    CASE WHEN warehouse_city IN ('Mumbai Wh', 'Mumbai Warehouse', 'Pune Wh', 'Pune Warehouse', 'Delhi Warehouse')
         THEN split_part(warehouse_city, ' ', 1) ELSE warehouse_city END AS warehouse_city,
    CASE WHEN transport_mode IN ('Road Transport', 'Truck', 'By Road') THEN 'Road'
        ELSE transport_mode END AS transport_mode,
    coalesce(shipping_cost, 0) AS shipping_cost)
FROM dated_rows
