-- uses: executive_overview
SELECT total_cost FROM executive_overview
