-- uses: customer_features
SELECT customer_id, segment, recency, dependency_score,
       ln(1 + monetary) AS log_revenue,
       least(frequency, 50) AS capped_frequency,
       if(loyal_defa = 1, 'Loyal', 'Discount Hunter') AS label_a,
       if(loyal_defb = 1, 'Loyal', 'Non-Loyal') AS label_b
FROM customer_features
