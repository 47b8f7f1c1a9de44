-- uses: customer_chart_points
SELECT customer_id, segment, recency, log_revenue FROM customer_chart_points
