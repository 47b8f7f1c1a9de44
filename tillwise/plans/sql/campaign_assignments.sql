-- uses: assign_segments
SELECT customer_id, generate_subscripts(campaigns, 1)::INT AS campaign_no, segment,
       unnest(campaigns).title AS title, unnest(campaigns).description AS description
FROM assign_segments
JOIN playbook USING (segment)
