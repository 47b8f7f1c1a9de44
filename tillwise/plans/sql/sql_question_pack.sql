-- uses: loyalty_classes, loyal_revenue_quintiles, value_tier_profile, high_value_warnings, country_demand, country_opportunity, promo_sunset_candidates, promo_rollout_phases, ideal_customer_profile, segment_priorities, kpi_summary
SELECT question, row_count, coalesce(covered, 0)::BIGINT AS customers_covered
FROM (
    SELECT 'loyalty_classes', count(*), sum(customers) FROM loyalty_classes
    UNION ALL SELECT 'loyal_revenue_quintiles', count(*), sum(customers) FROM loyal_revenue_quintiles
    UNION ALL SELECT 'value_tier_profile', count(*), sum(customers) FROM value_tier_profile
    UNION ALL SELECT 'high_value_warnings', count(*), sum(1) FROM high_value_warnings
    UNION ALL SELECT 'country_demand', count(*), sum(customers) FROM country_demand
    UNION ALL SELECT 'country_opportunity', count(*), sum(customers) FROM country_opportunity
    UNION ALL SELECT 'promo_sunset_candidates', count(*), sum(customers) FROM promo_sunset_candidates
    UNION ALL SELECT 'promo_rollout_phases', count(*), sum(customers) FROM promo_rollout_phases
    UNION ALL SELECT 'ideal_customer_profile', count(*), sum(n) FROM ideal_customer_profile
    UNION ALL SELECT 'segment_priorities', count(*), sum(customers) FROM segment_priorities
    UNION ALL SELECT 'kpi_summary', count(*), sum(total_customers) FROM kpi_summary
) answers(question, row_count, covered)
