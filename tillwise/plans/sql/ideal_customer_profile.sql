-- uses: group_means
SELECT label AS customer_group, coalesce(customers, 0) AS n,
       round(mean_days, 0)::DOUBLE AS avg_recency_days,
       round(mean_orders, 1)::DOUBLE AS avg_orders,
       round(mean_spend, 0)::DOUBLE AS avg_revenue,
       round((mean_tenure / 30)::DECIMAL(28, 9), 1)::DOUBLE AS avg_tenure_months,
       round(mean_dependency, 3)::DOUBLE AS avg_promo_dependency,
       round(100 * mean_returned, 1) AS return_rate_pct,
       round(100 * share_satisfied, 0)::DOUBLE AS pct_satisfied,
       most_days AS max_recency_cutoff, fewest_orders AS min_frequency_cutoff, least_spend AS min_revenue_cutoff
FROM (VALUES ('tenth', 'Top 10%'), ('tenth', 'Remaining 90%')) wanted(question, label)
LEFT JOIN group_means USING (question, label)
