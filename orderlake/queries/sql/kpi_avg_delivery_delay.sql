-- uses: executive_overview
SELECT avg_delivery_delay_days FROM executive_overview
