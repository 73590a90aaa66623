-- uses: executive_overview
SELECT quality_issue_pct FROM executive_overview
