-- uses: sales, customer_features
WITH taken AS (
    SELECT customer_id, sum(revenue) AS paid,
           sum(if(unit_price < list_price, revenue, 0)) AS paid_below_list,
           sum(quantity * greatest(list_price - unit_price, 0)) AS saved
    FROM sales
    JOIN products USING (stock_code)
    WHERE list_price IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY customer_id
)
SELECT segment, count(*) AS customers,
       count(*) FILTER (paid_below_list > paid - paid_below_list) AS mostly_discounted,
       avg(dependency_score) AS avg_dependency,
       sum(paid_below_list) / sum(paid) AS discounted_share,
       coalesce(sum(saved), 0) AS discount_given
FROM customer_features
LEFT JOIN taken USING (customer_id)
GROUP BY segment
