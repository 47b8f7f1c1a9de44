-- uses: snapshot_date, sales, assign_segments, segment_of_scores
WITH timed AS (
    SELECT *, invoice_date >= (FROM snapshot_date) - INTERVAL 90 DAY AS is_new FROM sales
), standings AS (
    SELECT customer_id,
           (epoch_us(max(max(invoice_date)) OVER ()) - epoch_us(max(invoice_date))) // 86400000000 + 1 AS recency,
           count(DISTINCT invoice_no) AS frequency,
           sum(revenue) AS monetary
    FROM timed
    WHERE NOT is_new
    GROUP BY customer_id
), ranked AS (
    SELECT *,
           rank() OVER (ORDER BY recency NULLS LAST) - 1 AS more_recent,
           row_number() OVER (ORDER BY frequency, customer_id) - 1 AS less_frequent,
           row_number() OVER (ORDER BY monetary, customer_id) - 1 AS spent_less,
           greatest(count(recency) OVER () - 1, 1) AS dated_peers,
           greatest(count(*) OVER () - 1, 1) AS peers
    FROM standings
), scored AS (
    SELECT customer_id,
           if(recency IS NULL, 1, 6 - greatest(ceil(5 * more_recent / dated_peers), 1))::INT AS r_score,
           greatest(ceil(5 * less_frequent / peers), 1)::INT AS f_score,
           greatest(ceil(5 * spent_less / peers), 1)::INT AS m_score
    FROM ranked
), moves AS (
    SELECT customer_id, coalesce(earlier.segment, 'None') AS from_segment, today.segment AS to_segment
    FROM assign_segments today
    LEFT JOIN (FROM scored JOIN segment_of_scores USING (r_score, f_score, m_score)) earlier USING (customer_id)
)
SELECT from_segment, to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share,
       count(spent) AS buyers,
       coalesce(sum(spent), 0) AS new_revenue
FROM moves
LEFT JOIN (SELECT customer_id, sum(revenue) AS spent FROM timed WHERE is_new GROUP BY ALL) USING (customer_id)
GROUP BY from_segment, to_segment
