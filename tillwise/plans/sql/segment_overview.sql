-- uses: segment_names, customer_features
SELECT segment, rule_no AS display_order,
       count(customer_id) AS customers,
       100 * count(customer_id) / nullif(sum(count(customer_id)) OVER (), 0) AS customer_share_pct,
       sum(monetary) AS revenue,
       sum(monetary)::DOUBLE / 1000 AS revenue_thousands,
       avg(r_score) AS mean_r, avg(f_score) AS mean_f, avg(m_score) AS mean_m
FROM segment_names
LEFT JOIN customer_features USING (segment)
GROUP BY segment, rule_no
