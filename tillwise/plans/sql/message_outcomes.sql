-- uses: sales
WITH starts AS (
    SELECT message_id, customer_id, campaign, event_type AS arm, event_time AS message_time
    FROM campaign_events
    WHERE event_type IN ('sent', 'held_out') AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY event_time, event_id) = 1
)
SELECT starts.*, min(invoice_date) AS first_sale_time, sum(revenue) AS revenue
FROM starts
LEFT JOIN sales
    ON sales.customer_id = starts.customer_id
    AND invoice_date > message_time AND invoice_date <= message_time + INTERVAL 30 DAY
WHERE starts.customer_id IS NOT NULL AND campaign IS NOT NULL
GROUP BY ALL
