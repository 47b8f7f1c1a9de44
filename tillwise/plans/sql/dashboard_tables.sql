-- uses: overview_kpis, segment_overview, customer_chart_points, dependency_histogram, frequency_histogram, pareto_curve, pareto_threshold, rf_density, revenue_box_stats
SELECT 'overview_kpis' AS dataset, count(*) AS row_count FROM overview_kpis
UNION ALL SELECT 'segment_overview', count(*) FROM segment_overview
UNION ALL SELECT 'customer_chart_points', count(*) FROM customer_chart_points
UNION ALL SELECT 'dependency_histogram', count(*) FROM dependency_histogram
UNION ALL SELECT 'frequency_histogram', count(*) FROM frequency_histogram
UNION ALL SELECT 'pareto_curve', count(*) FROM pareto_curve
UNION ALL SELECT 'pareto_threshold', count(*) FROM pareto_threshold
UNION ALL SELECT 'rf_density', count(*) FROM rf_density
UNION ALL SELECT 'revenue_box_stats', count(*) FROM revenue_box_stats
