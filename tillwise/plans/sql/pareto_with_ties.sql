-- uses: pareto_curve
SELECT customer_id, monetary,
       sum(monetary) OVER (ORDER BY monetary DESC RANGE UNBOUNDED PRECEDING) AS cum_revenue,
       sum(monetary) OVER () AS total_revenue,
       round(cum_pct_customers::DECIMAL(28, 11), 2)::DOUBLE AS pct_customers,
       round((max(cum_pct_revenue) OVER (PARTITION BY monetary))::DECIMAL(28, 11), 2)::DOUBLE AS pct_revenue
FROM pareto_curve
