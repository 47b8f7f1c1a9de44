-- uses: segment_profile
SELECT segment, playbook_order, priority,
       coalesce(customers, 0) AS customers,
       coalesce(avg_monetary, 0) AS avg_revenue,
       coalesce(avg_dependency, 0) AS avg_dependency,
       expected_lift, kpi,
       coalesce([entry.title FOR entry IN campaigns IF entry.title IS NOT NULL], []) AS campaign_titles,
       promo_action
FROM playbook
LEFT JOIN segment_profile USING (segment)
