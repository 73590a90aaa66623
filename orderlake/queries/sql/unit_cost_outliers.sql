-- uses: silver_rows
WITH priced AS (SELECT order_id, order_date, supplier_id, product_id, unit_cost FROM silver_rows WHERE unit_cost > 0),
usual AS (
    SELECT product_id, list_sort(list(unit_cost))[(count(*) + 1) // 2] AS usual_unit_cost
    FROM priced
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT *, CASE WHEN unit_cost > usual_unit_cost THEN 'high' ELSE 'low' END AS direction
FROM priced JOIN usual USING (product_id)
WHERE unit_cost > 5 * usual_unit_cost::DECIMAL(38, 4) OR 5 * unit_cost::DECIMAL(38, 4) < usual_unit_cost
