WITH by_value AS (
    SELECT 'countries' AS panel, country AS label, revenue AS amount FROM revenue_by_country
    UNION ALL SELECT 'products', product, revenue FROM revenue_by_product
    UNION ALL SELECT 'levels', level, n_logs FROM log_level_counts
    UNION ALL SELECT 'reasons', reason, count(*) FROM judged_rows
        WHERE feed = 'sales' AND NOT is_valid GROUP BY reason
)
SELECT panel,
       row_number() OVER (PARTITION BY panel ORDER BY amount DESC, label NULLS FIRST) AS position,
       label, amount::DOUBLE AS value
FROM by_value
UNION ALL SELECT 'kpis', unnest([1, 2, 3, 4]),
    unnest(['total_revenue', 'n_transactions', 'average_basket', 'n_products']),
    unnest([total_revenue::DOUBLE, n_transactions, average_basket, n_products]) FROM business_kpis
UNION ALL SELECT 'health', unnest([1, 2, 3]), unnest(['health_pct', 'n_valid', 'n_quarantined']),
    unnest([health_pct, n_valid, n_quarantined]) FROM data_health WHERE feed = 'sales'
UNION ALL SELECT 'daily', row_number() OVER (ORDER BY day), day::DATE::VARCHAR, n_sales
    FROM daily_sales
UNION ALL SELECT 'rejects', position, line_id::VARCHAR, NULL FROM quarantine_sample
UNION ALL SELECT 'events', position, user_id || ',' || event_type, epoch_us(ts) / 1e6
    FROM latest_events
