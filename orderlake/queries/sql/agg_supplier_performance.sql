-- uses: kpi_measures
SELECT member AS supplier_id, * EXCLUDE (merged, axis, member) REPLACE (
    coalesce(avg_delivery_delay_days, 0) AS avg_delivery_delay_days,
    coalesce(avg_lead_time_days, 0) AS avg_lead_time_days)
FROM kpi_measures
WHERE axis = 'supplier' AND NOT merged
