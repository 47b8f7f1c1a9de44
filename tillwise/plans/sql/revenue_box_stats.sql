-- uses: customer_features
WITH points AS (
    SELECT segment, ln(1 + monetary) AS y,
           quantile_cont(y, 0.25) OVER box AS q1, quantile_cont(y, 0.5) OVER box AS q2,
           quantile_cont(y, 0.75) OVER box AS q3
    FROM customer_features
    WHERE segment IN ('Champions', 'Loyal Customers', 'At Risk', 'Lost')
    WINDOW box AS (PARTITION BY segment)
), whiskers AS (
    SELECT *,
           least(q1, min(y) FILTER (y >= q1 - 1.5 * (q3 - q1)) OVER box) AS whisker_low,
           greatest(q3, max(y) FILTER (y <= q3 + 1.5 * (q3 - q1)) OVER box) AS whisker_high
    FROM points
    WINDOW box AS (PARTITION BY segment)
)
SELECT segment, count(*) AS customers, q1, q2, q3, whisker_low, whisker_high,
       count(*) FILTER (y < whisker_low OR y > whisker_high) AS outliers
FROM whiskers
GROUP BY ALL
