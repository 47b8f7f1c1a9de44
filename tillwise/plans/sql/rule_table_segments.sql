-- uses: rfm_scores, assign_segments
SELECT customer_id, sets.rule_set, rules.rule_no, rules.segment,
       rules.segment IS DISTINCT FROM standard.segment AS changed
FROM (SELECT *, unnest((SELECT list(DISTINCT rule_set) FROM segment_rules)) AS rule_set FROM rfm_scores) sets
JOIN assign_segments standard USING (customer_id)
LEFT JOIN segment_rules rules
    ON rules.rule_set = sets.rule_set
    AND coalesce(r_score >= r_min, true) AND coalesce(r_score <= r_max, true)
    AND coalesce(f_score >= f_min, true) AND coalesce(f_score <= f_max, true)
    AND coalesce(m_score >= m_min, true) AND coalesce(m_score <= m_max, true)
QUALIFY row_number() OVER (PARTITION BY customer_id, sets.rule_set ORDER BY rules.rule_no) = 1
