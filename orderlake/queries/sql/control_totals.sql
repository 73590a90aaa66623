-- uses: fact_audit
SELECT COLUMNS('^total_'), quality_issue_rows FROM fact_audit
