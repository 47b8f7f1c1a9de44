-- uses: rfm_scores
SELECT r_score::INT AS r_score,
       count(*) FILTER (f_score = 1) AS f1,
       count(*) FILTER (f_score = 2) AS f2,
       count(*) FILTER (f_score = 3) AS f3,
       count(*) FILTER (f_score = 4) AS f4,
       count(*) FILTER (f_score = 5) AS f5
FROM range(1, 6) grid(r_score)
LEFT JOIN rfm_scores USING (r_score)
GROUP BY ALL
