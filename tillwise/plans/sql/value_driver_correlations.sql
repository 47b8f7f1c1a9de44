-- uses: customer_features
WITH listed AS (
    SELECT ['recency', 'frequency', 'tenure_days', 'n_items', 'dependency_score', 'return_rate'] AS features
), pairs AS (
    SELECT unnest((FROM listed)) AS feature,
           unnest([recency, frequency, tenure_days, n_items, dependency_score, return_rate]::DOUBLE[]) AS x,
           monetary AS y
    FROM customer_features
), ranked AS (
    SELECT *,
           (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs
    WHERE x IS NOT NULL
    WINDOW by_x AS (PARTITION BY feature ORDER BY x), by_y AS (PARTITION BY feature ORDER BY y)
)
SELECT feature, count(x) AS customers,
       if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS pearson,
       if(min(x) < max(x) AND min(y) < max(y), corr(x_rank, y_rank), NULL) AS spearman
FROM (SELECT unnest(features) AS feature FROM listed)
LEFT JOIN ranked USING (feature)
GROUP BY feature
