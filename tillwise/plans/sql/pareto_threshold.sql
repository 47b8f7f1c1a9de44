-- uses: pareto_curve
SELECT min(rank_no) AS customers_needed, min(cum_pct_customers) AS pct_customers
FROM (
    FROM pareto_curve
    QUALIFY sum(monetary) OVER () > 0 AND 5 * sum(monetary) OVER (ORDER BY rank_no) >= 4 * sum(monetary) OVER ()
)
