-- uses: silver_rows
SELECT category, coalesce(sum(procurement_cost), 0) AS total_procurement_cost,
       row_number() OVER (ORDER BY total_procurement_cost DESC, category NULLS LAST) AS ranking
FROM silver_rows
GROUP BY category
