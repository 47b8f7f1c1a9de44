-- uses: segment_overview
SELECT segment, mean_r, mean_f, mean_m FROM segment_overview WHERE customers > 0
