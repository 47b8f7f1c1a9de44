-- uses: customer_totals
-- Values and edges are counted in 40ths, in which both are whole.
WITH capped AS (
    SELECT 40 * least(frequency, 30) AS orders FROM customer_totals
), bins AS (
    SELECT unnest(range(1, 41))::INT AS bin_no,
           min(orders) - if(min(orders) = max(orders), 20, 0) AS low,
           if(min(orders) = max(orders), 40, max(orders) - min(orders)) // 40 AS width
    FROM capped
    HAVING count(*) > 0
)
SELECT bin_no,
       (low + width * (bin_no - 1)) / 40 AS bin_left,
       (low + width * bin_no) / 40 AS bin_right,
       (SELECT count(*) FROM capped
        WHERE orders >= low + width * (bin_no - 1) AND (orders < low + width * bin_no OR bin_no = 40)) AS customers,
       (SELECT median(frequency) FROM customer_totals) AS median_frequency
FROM bins
