-- uses: group_means
SELECT label AS rollout_phase, customers,
       round(mean_spend, 0)::DOUBLE AS avg_revenue,
       round(mean_dependency, 3)::DOUBLE AS avg_dependency,
       round((spend * raw_dependency)::DECIMAL(28, 7), 0)::DOUBLE AS projected_risk_revenue
FROM group_means
WHERE question = 'phase'
