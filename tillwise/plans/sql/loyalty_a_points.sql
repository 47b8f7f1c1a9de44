-- uses: customer_chart_points
SELECT customer_id, dependency_score, log_revenue, label_a FROM customer_chart_points
