-- uses: customer_totals
SELECT customer_id,
       if(recency IS NULL, 1, 6 - greatest(ceil(5 * more_recent / dated_peers), 1))::INT AS r_score,
       greatest(ceil(5 * less_frequent / peers), 1)::INT AS f_score,
       greatest(ceil(5 * spent_less / peers), 1)::INT AS m_score,
       concat(r_score, f_score, m_score) AS rfm_score,
       r_score + f_score + m_score AS rfm_total
FROM (
    SELECT *,
           rank() OVER (ORDER BY recency NULLS LAST) - 1 AS more_recent,
           row_number() OVER (ORDER BY frequency, customer_id) - 1 AS less_frequent,
           row_number() OVER (ORDER BY monetary, customer_id) - 1 AS spent_less,
           greatest(count(recency) OVER () - 1, 1) AS dated_peers,
           greatest(count(*) OVER () - 1, 1) AS peers
    FROM customer_totals
)
