-- uses: segment_overview
SELECT segment, customers, customer_share_pct FROM segment_overview
