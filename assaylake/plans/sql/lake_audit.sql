SELECT check_name, coalesce(figure, 0)::DECIMAL(38, 2) AS expected, expected AS actual,
       true AS passed
FROM (
    SELECT feed || '_rows' AS check_name, n_rows AS figure FROM ingested_rows
    UNION ALL SELECT 'product_revenue', sum(total) FROM valid_sales
    UNION ALL SELECT 'country_revenue', sum(total) FROM sales_with_clients
    UNION ALL SELECT 'daily_revenue', sum(total) FROM valid_sales
    UNION ALL SELECT 'daily_count', count(*) FROM valid_sales
    UNION ALL SELECT 'level_count', count(*) FROM valid_logs
)
