-- uses: group_means
SELECT *,
       round_even(round(1000 * total_revenue / nullif(sum(total_revenue) OVER (), 0), 9), 0) / 10 AS revenue_share_pct
FROM (
    SELECT label AS segment, customers,
           round_even((100 * mean_days)::DOUBLE, 0) / 100 AS avg_recency,
           round_even((100 * mean_orders)::DOUBLE, 0) / 100 AS avg_frequency,
           round_even((100 * mean_spend)::DOUBLE, 0) / 100 AS avg_monetary,
           round_even((100 * spend)::DOUBLE, 0) / 100 AS total_revenue,
           round_even((100 * mean_dependency)::DOUBLE, 0) / 100 AS avg_dependency,
           round_even((100 * share_satisfied)::DOUBLE, 0) / 100 AS pct_satisfied,
           round_even((100 * share_loyal_a)::DOUBLE, 0) / 100 AS loyal_defa_pct,
           round_even((100 * share_loyal_b)::DOUBLE, 0) / 100 AS loyal_defb_pct
    FROM group_means
    WHERE question = 'segment'
)
