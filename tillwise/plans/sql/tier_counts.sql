-- uses: tier_and_loyalty
SELECT value_tier, count(*) AS customers FROM tier_and_loyalty GROUP BY value_tier
