-- uses: assign_segments
SELECT customer_id, segment, retention_priority, priority, action_group,
       coalesce(nullif(urgency, ''), 'medium') AS urgency
FROM assign_segments
LEFT JOIN playbook USING (segment)
