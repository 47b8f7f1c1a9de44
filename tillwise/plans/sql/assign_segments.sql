-- uses: rfm_scores, segment_of_scores
SELECT customer_id, rule_no, segment FROM rfm_scores JOIN segment_of_scores USING (r_score, f_score, m_score)
