-- uses: segment_overview
SELECT segment, revenue, revenue_thousands FROM segment_overview WHERE customers > 0
