-- uses: message_outcomes, assign_segments, customer_totals
WITH last_messages AS (
    FROM message_outcomes
    WHERE arm = 'sent'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY message_time DESC) = 1
), contacts AS (
    SELECT customer_id, bool_or(event_type = 'unsubscribed') AS opted_out
    FROM campaign_events
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id,
       CASE WHEN opted_out THEN 'unsubscribed'
            WHEN segment = 'Lost' AND first_sale_time IS NULL AND message_time + INTERVAL 30 DAY <= snapshot
            THEN 'no_response' END AS reason,
       message_time AS last_sent
FROM contacts
LEFT JOIN last_messages USING (customer_id)
LEFT JOIN assign_segments USING (customer_id)
LEFT JOIN customer_totals USING (customer_id)
WHERE reason IS NOT NULL
