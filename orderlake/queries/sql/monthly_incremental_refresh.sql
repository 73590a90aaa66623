-- uses: kpi_measures, silver_rows, winning_rows
WITH touched AS (
    SELECT order_date FROM winning_rows
    UNION ALL
    SELECT order_date FROM silver_rows SEMI JOIN winning_rows USING (order_id)
)
SELECT member AS order_month, * EXCLUDE (merged, axis, member, avg_defect_rate, avg_lead_time_days, quality_issue_rate),
       (member IN (SELECT strftime(order_date, '%Y-%m') FROM touched)) IS TRUE AS refreshed
FROM kpi_measures
WHERE axis = 'month' AND merged
