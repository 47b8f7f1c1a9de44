-- uses: customer_totals, promo_dependency
-- A value reaches a quantile when the last of its equals lies at or beyond the quantile's position.
SELECT customer_id,
       CASE WHEN 100 * spend_position >= 66 * last_position THEN 'High'
            WHEN 100 * spend_position >= 33 * last_position THEN 'Mid'
            ELSE 'Low' END AS value_tier,
       (value_tier = 'High' AND dependency_score < 0.5)::INT AS loyal_defa,
       coalesce(2 * order_position >= last_position AND recency <= 90, false)::INT AS loyal_defb
FROM (
    SELECT *,
           count(*) OVER (ORDER BY monetary) - 1 AS spend_position,
           count(*) OVER (ORDER BY frequency) - 1 AS order_position,
           count(*) OVER () - 1 AS last_position
    FROM customer_totals
)
JOIN promo_dependency USING (customer_id)
