-- uses: customer_features, sql_rfm_segments
SELECT coalesce(main.segment, 'None') AS main_segment,
       coalesce(tiled.segment, 'None') AS sql_segment,
       count(*) AS customers,
       count(*) FILTER (r_score = r AND f_score = f AND m_score = m) AS same_scores,
       coalesce(sum(monetary), 0) AS revenue
FROM customer_features main
FULL JOIN sql_rfm_segments tiled USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
