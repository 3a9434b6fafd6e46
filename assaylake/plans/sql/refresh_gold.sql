SELECT 'revenue_by_product' AS dataset, product AS group_key, revenue, NULL::BIGINT AS n_rows
FROM revenue_by_product
UNION ALL SELECT 'revenue_by_country', country, revenue, NULL FROM revenue_by_country
UNION ALL SELECT 'daily_sales', day::DATE::VARCHAR, revenue, n_sales FROM daily_sales
UNION ALL SELECT 'log_level_counts', level, NULL, n_logs FROM log_level_counts
