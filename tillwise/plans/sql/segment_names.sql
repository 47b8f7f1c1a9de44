-- The standard segments, by rule number.
FROM (VALUES (1, 'Champions'), (2, 'Loyal Customers'), (3, 'Potential Loyalists'), (4, 'New Customers'),
             (5, 'Promising'), (6, 'At Risk'), (7, 'Can''t Lose Them'), (8, 'Need Attention'), (9, 'Lost')
) named(rule_no, segment)
