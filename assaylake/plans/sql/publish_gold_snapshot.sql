WITH stages(stage, version, cut) AS (
    VALUES ('interrupted', 1, TIMESTAMP '2026-06-15'), ('finished', 2, TIMESTAMP 'infinity')
)
SELECT stage, dataset, version, n_rows, coalesce(amount, 0)::DECIMAL(38, 2) AS amount
FROM stages, LATERAL (
    SELECT 'revenue_by_product' AS dataset, count(DISTINCT product) AS n_rows, sum(total) AS amount
    FROM valid_sales WHERE received_at < cut
    UNION ALL
    SELECT 'revenue_by_country', count(DISTINCT [country]), sum(total)
    FROM valid_sales JOIN crm_clients USING (client_id) WHERE received_at < cut
    UNION ALL
    SELECT 'daily_sales', count(DISTINCT sale_date), sum(total)
    FROM valid_sales WHERE received_at < cut
    UNION ALL
    SELECT 'log_level_counts', count(DISTINCT level), count(*)
    FROM valid_logs WHERE received_at < cut
)
