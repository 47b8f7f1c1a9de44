-- uses: group_means
SELECT label AS segment, sublabel AS value_tier, customers,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round(mean_spend, 2)::DOUBLE AS avg_revenue,
       round(mean_orders, 1)::DOUBLE AS avg_frequency,
       round(mean_days, 0)::DOUBLE AS avg_recency,
       round((spend * raw_dependency)::DECIMAL(28, 7), 0)::DOUBLE AS at_risk_revenue,
       CASE WHEN mean_dependency > 0.7 AND mean_orders < 5 THEN '🔴 Phase Out Promos — Low loyalty signal'
            WHEN mean_dependency > 0.5 AND mean_spend > 500 THEN '🟡 Reduce Gradually — High value, test sensitivity'
            WHEN mean_dependency < 0.4 THEN '🟢 Maintain — Organically loyal'
            ELSE '⚪ Monitor — Insufficient signal' END AS promo_action
FROM group_means
WHERE question = 'segment and tier'
