-- uses: customer_totals
SELECT customer_id, row_number() OVER from_the_top AS rank_no, monetary,
       100 * row_number() OVER from_the_top / count(*) OVER () AS cum_pct_customers,
       100 * sum(monetary) OVER from_the_top / nullif(sum(monetary) OVER (), 0) AS cum_pct_revenue
FROM customer_totals
WINDOW from_the_top AS (ORDER BY monetary DESC, customer_id)
