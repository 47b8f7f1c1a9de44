-- uses: sales, customer_totals, segment_of_scores
WITH homes AS (
    SELECT customer_id, country AS home_country
    FROM sales
    WHERE country IS NOT NULL
    GROUP BY customer_id, country
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, country) = 1
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY home_country ORDER BY recency NULLS LAST) - 1 AS more_recent,
           row_number() OVER (PARTITION BY home_country ORDER BY frequency, customer_id) - 1 AS less_frequent,
           row_number() OVER (PARTITION BY home_country ORDER BY monetary, customer_id) - 1 AS spent_less,
           greatest(count(recency) OVER (PARTITION BY home_country) - 1, 1) AS dated_peers,
           greatest(count(*) OVER (PARTITION BY home_country) - 1, 1) AS peers
    FROM customer_totals
    LEFT JOIN homes USING (customer_id)
), scored AS (
    SELECT customer_id, home_country,
           if(recency IS NULL, 1, 6 - greatest(ceil(5 * more_recent / dated_peers), 1))::INT AS r_score,
           greatest(ceil(5 * less_frequent / peers), 1)::INT AS f_score,
           greatest(ceil(5 * spent_less / peers), 1)::INT AS m_score
    FROM ranked
)
SELECT scored.*, segment FROM scored JOIN segment_of_scores USING (r_score, f_score, m_score)
