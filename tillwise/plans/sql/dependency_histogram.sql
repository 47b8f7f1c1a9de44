-- uses: customer_features
-- Scores and edges are counted in 300000ths, in which both are whole.
WITH scores AS (
    SELECT value_tier, 30 * round(10000 * dependency_score)::BIGINT AS score FROM customer_features
), bins AS (
    SELECT value_tier, unnest(range(1, 31))::INT AS bin_no,
           min(score) - if(min(score) = max(score), 150000, 0) AS low,
           if(min(score) = max(score), 300000, max(score) - min(score)) // 30 AS width
    FROM scores
    GROUP BY value_tier
)
SELECT value_tier, bin_no,
       (low + width * (bin_no - 1)) / 300000 AS bin_left,
       (low + width * bin_no) / 300000 AS bin_right,
       (SELECT count(*) FROM scores
        WHERE scores.value_tier = bins.value_tier
          AND score >= low + width * (bin_no - 1) AND (score < low + width * bin_no OR bin_no = 30)) AS customers,
       (SELECT avg(score) / 300000 FROM scores) AS overall_mean
FROM bins
