-- uses: segment_names
SELECT r AS r_score, f AS f_score, m AS m_score, rule_no, segment
FROM (SELECT cell // 25 + 1 AS r, cell // 5 % 5 + 1 AS f, cell % 5 + 1 AS m FROM range(125) cells(cell))
JOIN segment_names ON rule_no = CASE
    WHEN r >= 4 AND f >= 4 THEN 1
    WHEN r >= 2 AND f >= 3 AND m >= 3 THEN 2
    WHEN r >= 3 AND f <= 3 AND m >= 3 THEN 3
    WHEN r >= 4 AND f <= 2 THEN 4
    WHEN r >= 3 AND f >= 2 AND m >= 2 THEN 5
    WHEN r <= 2 AND f >= 3 AND m >= 3 THEN 6
    WHEN r <= 2 AND f >= 4 AND m >= 4 THEN 7
    WHEN r <= 2 AND f >= 2 AND m >= 2 THEN 8
    ELSE 9 END
