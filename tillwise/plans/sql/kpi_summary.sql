-- uses: group_means
SELECT coalesce(customers, 0) AS total_customers,
       round(spend, 0)::DOUBLE AS total_revenue,
       round(mean_spend, 2)::DOUBLE AS avg_customer_revenue,
       round(mean_order_value, 2)::DOUBLE AS avg_order_value,
       round(mean_orders, 1)::DOUBLE AS avg_order_frequency,
       round(mean_days, 0)::DOUBLE AS avg_recency_days,
       round(mean_dependency, 3)::DOUBLE AS avg_promo_dependency,
       round(100 * mean_returned, 1) AS avg_return_rate_pct,
       round(100 * share_satisfied, 1)::DOUBLE AS pct_satisfied_customers,
       loyal_a AS loyal_customers_defa,
       loyal_b AS loyal_customers_defb,
       round(100 * share_loyal_a, 1)::DOUBLE AS loyal_pct_defa,
       round(100 * share_loyal_b, 1)::DOUBLE AS loyal_pct_defb
FROM (VALUES ('all')) wanted(question)
LEFT JOIN group_means USING (question)
