-- uses: tier_and_loyalty
SELECT customer_id, loyal_defa FROM tier_and_loyalty
