-- uses: rfm_scores
SELECT customer_id, rfm_score, rfm_total FROM rfm_scores
