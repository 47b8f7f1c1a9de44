-- uses: message_outcomes
FROM message_outcomes WHERE first_sale_time IS NOT NULL
