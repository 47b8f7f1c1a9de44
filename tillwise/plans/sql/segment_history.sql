-- uses: sales, segment_of_scores
WITH runs AS (
    SELECT DISTINCT (date_trunc('quarter', invoice_date) + INTERVAL 3 MONTH)::DATE AS cutoff FROM sales
), standings AS (
    SELECT cutoff, customer_id,
           (epoch_us(max(max(invoice_date)) OVER (PARTITION BY cutoff)) - epoch_us(max(invoice_date)))
               // 86400000000 + 1 AS recency,
           count(DISTINCT invoice_no) AS frequency,
           sum(revenue) AS monetary
    FROM runs
    JOIN sales ON invoice_date < cutoff
    GROUP BY cutoff, customer_id
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY cutoff ORDER BY recency NULLS LAST) - 1 AS more_recent,
           row_number() OVER (PARTITION BY cutoff ORDER BY frequency, customer_id) - 1 AS less_frequent,
           row_number() OVER (PARTITION BY cutoff ORDER BY monetary, customer_id) - 1 AS spent_less,
           greatest(count(recency) OVER (PARTITION BY cutoff) - 1, 1) AS dated_peers,
           greatest(count(*) OVER (PARTITION BY cutoff) - 1, 1) AS peers
    FROM standings
), scored AS (
    SELECT customer_id, cutoff,
           if(recency IS NULL, 1, 6 - greatest(ceil(5 * more_recent / dated_peers), 1))::INT AS r_score,
           greatest(ceil(5 * less_frequent / peers), 1)::INT AS f_score,
           greatest(ceil(5 * spent_less / peers), 1)::INT AS m_score
    FROM ranked
), changes AS (
    FROM scored
    JOIN segment_of_scores USING (r_score, f_score, m_score)
    QUALIFY segment IS DISTINCT FROM lag(segment) OVER (PARTITION BY customer_id ORDER BY cutoff)
)
SELECT customer_id, cutoff AS valid_from, lead(cutoff) OVER (PARTITION BY customer_id ORDER BY cutoff) AS valid_to,
       segment
FROM changes
