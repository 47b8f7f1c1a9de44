-- uses: line_outcomes
SELECT loaded_on, outcome, count(*) AS line_count, coalesce(sum(quantity * unit_price), 0) AS amount
FROM line_outcomes
GROUP BY ALL
