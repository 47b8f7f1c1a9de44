-- uses: customer_features
SELECT count(*) AS customers,
       count(DISTINCT segment) AS segments,
       count(*) FILTER (value_tier = 'High') AS high_tier,
       count(*) FILTER (value_tier = 'Mid') AS mid_tier,
       count(*) FILTER (value_tier = 'Low') AS low_tier,
       round_even(round(1000 * avg(dependency_score), 7), 0) / 1000 AS avg_dependency,
       round_even(1000 * avg(return_rate), 0) / 1000 AS avg_return_rate,
       round_even(round(1000 * avg(satisfaction_flag), 7), 0) / 10 AS pct_satisfied,
       count(*) FILTER (loyal_defa = 1) AS loyal_a,
       count(*) FILTER (loyal_defb = 1) AS loyal_b,
       round_even(round(1000 * avg((loyal_defa = loyal_defb)::INT), 7), 0) / 10 AS agreement_pct
FROM customer_features
