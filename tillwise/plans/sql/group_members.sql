-- uses: customer_features, customer_groups
-- Every customer once for each group that a business question reports on.
SELECT 'all' AS question, NULL AS label, NULL AS sublabel, * FROM customer_features
UNION ALL
SELECT 'segment', segment, NULL, * FROM customer_features
UNION ALL
SELECT 'tier', value_tier, NULL, * FROM customer_features
UNION ALL
SELECT 'segment and tier', segment, value_tier, * FROM customer_features
UNION ALL
SELECT 'tenth', customer_group, NULL, * EXCLUDE (customer_group) FROM customer_groups
UNION ALL
SELECT 'country', country, NULL, * EXCLUDE (country)
FROM customer_features JOIN (SELECT DISTINCT customer_id, country FROM invoice_lines) USING (customer_id)
UNION ALL
SELECT 'loyal band', ntile(5) OVER (ORDER BY monetary DESC, customer_id)::VARCHAR, NULL, *
FROM customer_features WHERE loyal_defa = 1
UNION ALL
SELECT 'loyalty',
       CASE (loyal_defa, loyal_defb)
           WHEN (1, 1) THEN 'Loyal (Both Definitions)'
           WHEN (1, 0) THEN 'Loyal by Revenue'
           WHEN (0, 1) THEN 'Loyal by Behaviour'
           WHEN (0, 0) THEN 'Discount Hunter / Inactive' END,
       NULL, *
FROM customer_features
UNION ALL
SELECT 'phase',
       CASE WHEN dependency_score >= 0.8 AND monetary < 300 THEN 'Phase 1 — Immediate sunset'
            WHEN dependency_score >= 0.6 AND monetary < 600 THEN 'Phase 2 — Q2 reduction'
            WHEN dependency_score >= 0.4 THEN 'Phase 3 — Test & monitor'
            ELSE 'No change — Organic' END,
       NULL, *
FROM customer_features
