-- uses: segment_profile
SELECT segment, total_revenue, avg_dependency, total_revenue * avg_dependency AS exposure FROM segment_profile
