-- uses: clean_lines
SELECT kind, count(customer_id) AS line_count, sum(quantity)::BIGINT AS units, sum(revenue) AS revenue
FROM (VALUES ('sale'), ('return')) kinds(kind)
LEFT JOIN clean_lines USING (kind)
GROUP BY kind
