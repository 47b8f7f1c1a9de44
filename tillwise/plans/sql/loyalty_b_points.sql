-- uses: customer_chart_points
SELECT customer_id, recency, capped_frequency, label_b FROM customer_chart_points
