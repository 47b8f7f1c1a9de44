-- uses: message_outcomes
SELECT campaign, arm,
       count(*) AS messages,
       count(*) FILTER (was_opened) AS opened,
       count(first_sale_time) AS converted,
       opened / messages AS open_rate,
       converted / messages AS conversion_rate,
       coalesce(sum(cost), 0) AS total_cost,
       total_cost / nullif(converted, 0) AS cost_per_conversion
FROM message_outcomes
JOIN (
    SELECT message_id, bool_or(event_type = 'opened') AS was_opened, sum(send_cost) AS cost
    FROM (SELECT DISTINCT * FROM campaign_events)
    GROUP BY message_id
) USING (message_id)
GROUP BY campaign, arm
