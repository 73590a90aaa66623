-- uses: executive_overview
SELECT total_orders FROM executive_overview
