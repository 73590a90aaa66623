-- uses: kpi_measures
SELECT member AS order_month, * EXCLUDE (merged, axis, member, avg_defect_rate, avg_lead_time_days, quality_issue_rate)
FROM kpi_measures
WHERE axis = 'month' AND NOT merged
