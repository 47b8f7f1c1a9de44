-- uses: segment_profile
SELECT segment, customers, avg_dependency, avg_monetary, if(avg_dependency < 0.5, 'Organic', 'Promo-Driven') AS side
FROM segment_profile
SEMI JOIN playbook USING (segment)
