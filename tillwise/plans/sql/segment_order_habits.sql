-- uses: snapshot_date, customer_orders, assign_segments, sales
WITH timed AS (
    SELECT *, order_time + INTERVAL 365 DAY >= (FROM snapshot_date) AS recent
    FROM customer_orders
    JOIN assign_segments USING (customer_id)
), by_order AS (
    SELECT segment, median(gap_days) AS median_gap_days,
           avg(order_value) FILTER (recent) / nullif(avg(order_value) FILTER (NOT recent), 0) - 1 AS order_value_growth
    FROM timed
    GROUP BY segment
), repeaters AS (
    SELECT customer_id FROM timed WHERE recent GROUP BY customer_id HAVING count(*) >= 3
), breadth AS (
    SELECT customer_id, count(DISTINCT category) AS categories
    FROM sales
    LEFT JOIN products USING (stock_code)
    GROUP BY customer_id
)
SELECT segment, count(*) AS customers, avg((customer_id IN (FROM repeaters))::INT) AS repeat_rate,
       median_gap_days, order_value_growth, avg(categories) AS category_breadth
FROM assign_segments
JOIN breadth USING (customer_id)
LEFT JOIN by_order USING (segment)
GROUP BY ALL
