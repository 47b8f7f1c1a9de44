-- uses: sales, snapshot_date, segment_history, customer_orders
WITH spells AS (
    SELECT spell.customer_id, valid_from, min(order_no) AS order_no
    FROM segment_history spell
    LEFT JOIN customer_orders placed
        ON placed.customer_id = spell.customer_id
        AND order_time >= valid_from AND order_time < coalesce(valid_to, DATE '9999-12-31')
    WHERE segment = 'At Risk' AND valid_from <= (FROM snapshot_date)
    GROUP BY ALL
), discounted AS (
    SELECT DISTINCT customer_id, invoice_no FROM sales JOIN products USING (stock_code) WHERE unit_price < list_price
), followed AS (
    SELECT valid_from, comeback.order_value,
           comeback.order_time + INTERVAL 90 DAY <= snapshot AS eligible,
           eligible AND later.order_time <= comeback.order_time + INTERVAL 90 DAY AS retained,
           discounted.invoice_no IS NULL AS full_price
    FROM (SELECT *, (FROM snapshot_date) AS snapshot FROM spells) spells
    LEFT JOIN customer_orders comeback USING (customer_id, order_no)
    LEFT JOIN customer_orders later ON later.customer_id = spells.customer_id AND later.order_no = spells.order_no + 1
    LEFT JOIN discounted ON discounted.customer_id = later.customer_id AND discounted.invoice_no = later.invoice_no
)
SELECT valid_from, count(*) AS at_risk, count(order_value) AS won_back, won_back / at_risk AS winback_rate,
       coalesce(sum(order_value), 0) AS recovered_revenue,
       count(*) FILTER (eligible) AS eligible_90,
       count(*) FILTER (retained) AS retained_90,
       retained_90 / nullif(eligible_90, 0) AS retention_90,
       count(*) FILTER (retained AND full_price) AS retained_full_price
FROM followed
GROUP BY valid_from
