-- uses: feature_summary
SELECT loyal_a, loyal_b, agreement_pct FROM feature_summary
