-- uses: group_means
SELECT label AS country, customers,
       round(spend, 0)::DOUBLE AS total_revenue,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round(mean_orders, 1)::DOUBLE AS avg_frequency,
       round(mean_days, 0)::DOUBLE AS avg_recency,
       round(100 * mean_returned, 1) AS avg_return_rate_pct,
       CASE WHEN mean_dependency < 0.4 THEN 'Organic Demand'
            WHEN mean_dependency < 0.65 THEN 'Mixed'
            ELSE 'Promo Driven' END AS demand_type
FROM group_means
WHERE question = 'country' AND customers >= 10
