-- uses: assign_segments, segment_migration, segment_names
WITH RECURSIVE mix(period_no, segment, expected) AS (
    SELECT 0, segment, count(*)::DOUBLE FROM assign_segments GROUP BY segment
    UNION ALL
    SELECT period_no + 1, coalesce(to_segment, segment), sum(expected * coalesce(share, 1))
    FROM mix
    LEFT JOIN segment_migration ON from_segment = segment
    WHERE period_no < 8
    GROUP BY ALL
)
SELECT period_no, segment, coalesce(expected, 0) AS expected_customers
FROM (SELECT segment, unnest(range(9))::INT AS period_no FROM segment_names)
LEFT JOIN mix USING (period_no, segment)
