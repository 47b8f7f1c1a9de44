-- uses: assign_segments, campaign_assignments, message_outcomes, suppression_list
WITH first_open AS (
    SELECT customer_id, campaign_no, title
    FROM campaign_assignments planned
    WHERE title IS NOT NULL
      AND customer_id NOT IN (SELECT customer_id FROM suppression_list)
      AND NOT EXISTS (FROM message_outcomes had WHERE had.customer_id = planned.customer_id AND had.campaign = title)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY campaign_no) = 1
)
SELECT customer_id, segment,
       CASE WHEN reason IS NOT NULL THEN 'suppressed' WHEN title IS NULL THEN 'nothing_left' ELSE 'send' END AS status,
       campaign_no, title
FROM assign_segments
LEFT JOIN suppression_list USING (customer_id)
LEFT JOIN first_open USING (customer_id)
