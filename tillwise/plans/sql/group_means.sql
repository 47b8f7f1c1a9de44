-- uses: group_members
-- Rounding to nine places removes floating-point noise, so that an exact half is seen as one.
SELECT question, label, sublabel,
       count(*) AS customers,
       sum(monetary) AS spend,
       min(monetary) AS least_spend,
       max(monetary) AS most_spend,
       max(recency) AS most_days,
       min(frequency) AS fewest_orders,
       avg(monetary)::DECIMAL(28, 9) AS mean_spend,
       avg(avg_order_val)::DECIMAL(28, 9) AS mean_order_value,
       avg(recency)::DECIMAL(28, 9) AS mean_days,
       avg(frequency)::DECIMAL(28, 9) AS mean_orders,
       avg(tenure_days) AS mean_tenure,
       avg(dependency_score) AS raw_dependency,
       avg(dependency_score)::DECIMAL(28, 9) AS mean_dependency,
       avg(return_rate) AS mean_returned,
       avg(satisfaction_flag)::DECIMAL(28, 9) AS share_satisfied,
       avg(loyal_defa)::DECIMAL(28, 9) AS share_loyal_a,
       avg(loyal_defb)::DECIMAL(28, 9) AS share_loyal_b,
       sum(loyal_defa)::BIGINT AS loyal_a,
       sum(loyal_defb)::BIGINT AS loyal_b
FROM group_members
GROUP BY ALL
