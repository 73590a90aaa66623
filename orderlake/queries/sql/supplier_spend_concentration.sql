-- uses: silver_rows
SELECT supplier_id, spend, ranking, so_far::DOUBLE / everything AS cumulative_share,
       CASE WHEN (so_far - spend) * 5 < everything * 4 THEN 'A'
            WHEN (so_far - spend) * 20 < everything * 19 THEN 'B' ELSE 'C' END AS spend_class
FROM (
    SELECT supplier_id, sum(procurement_cost) AS spend, row_number() OVER by_spend AS ranking,
           sum(spend) OVER by_spend AS so_far, sum(spend) OVER () AS everything
    FROM silver_rows
    WHERE supplier_id IS NOT NULL
    GROUP BY supplier_id
    HAVING spend > 0
    WINDOW by_spend AS (ORDER BY spend DESC, supplier_id)
)
