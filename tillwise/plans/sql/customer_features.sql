-- uses: customer_totals, return_satisfaction, promo_dependency, tier_and_loyalty, rfm_scores, assign_segments
SELECT customer_id, recency, frequency, monetary, avg_order_val, n_items, tenure_days, return_rate,
       satisfaction_flag, dependency_score, promo_orders, n_orders, value_tier, loyal_defa, loyal_defb,
       r_score, f_score, m_score, rfm_score, rfm_total, segment
FROM customer_totals
JOIN return_satisfaction USING (customer_id)
JOIN promo_dependency USING (customer_id)
JOIN tier_and_loyalty USING (customer_id)
JOIN rfm_scores USING (customer_id)
JOIN assign_segments USING (customer_id)
