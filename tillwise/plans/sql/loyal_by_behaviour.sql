-- uses: tier_and_loyalty
SELECT customer_id, loyal_defb FROM tier_and_loyalty
