-- uses: silver_rows
WITH monthly AS (
    SELECT category, date_trunc('month', order_date) AS first_day, coalesce(sum(procurement_cost), 0) AS spend
    FROM silver_rows
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
gapless AS (
    SELECT category, first_day, sum(spend) AS spend
    FROM (
        SELECT * FROM monthly
        UNION ALL
        SELECT category, unnest((SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)
        FROM monthly)), 0
        FROM (SELECT DISTINCT category FROM monthly)
    )
    GROUP BY ALL
)
SELECT category, strftime(first_day, '%Y-%m') AS order_month, spend,
       sum(spend) OVER (PARTITION BY category, year(first_day) ORDER BY first_day) AS spend_ytd,
       CASE WHEN last_month > 0 THEN (spend - last_month)::DOUBLE / last_month END AS month_growth,
       CASE WHEN last_year > 0 THEN (spend - last_year)::DOUBLE / last_year END AS year_growth
FROM (
    SELECT *, lag(spend) OVER in_time AS last_month, lag(spend, 12) OVER in_time AS last_year
    FROM gapless
    WINDOW in_time AS (PARTITION BY category ORDER BY first_day)
)
