WITH gone AS (
    SELECT client_id, true AS erased FROM crm_edits
    QUALIFY op = 'delete'
        AND 1 = row_number() OVER (PARTITION BY client_id ORDER BY edited_at DESC, edit_id DESC)
), stored (zone, dataset, row_key, client_id, amount) AS (
    SELECT 'bronze', 'sales', [line_id::VARCHAR], client_id, NULL::DECIMAL(29, 2) FROM sales_feed
    UNION ALL SELECT unnest(['bronze', 'silver']), 'clients', [client_id::VARCHAR], client_id, NULL
        FROM crm_clients
    UNION ALL SELECT 'silver', 'sales', [line_id::VARCHAR], client_id, total FROM valid_sales
    UNION ALL SELECT 'quarantine', 'sales', [line_id::VARCHAR], client_id, NULL
        FROM judged_sales WHERE failed_rules <> ''
    UNION ALL SELECT 'gold', 'revenue_by_product', [product], client_id, total FROM valid_sales
    UNION ALL SELECT 'gold', 'revenue_by_country', [country], client_id, total
        FROM valid_sales JOIN crm_clients USING (client_id)
    UNION ALL SELECT 'gold', 'daily_sales', [sale_date::VARCHAR], client_id, total FROM valid_sales
), datasets (zone, dataset, has_revenue) AS (
    VALUES ('bronze', 'sales', false), ('bronze', 'clients', false), ('silver', 'sales', true),
        ('silver', 'clients', false), ('quarantine', 'sales', false), ('gold', 'daily_sales', true),
        ('gold', 'revenue_by_product', true), ('gold', 'revenue_by_country', true)
)
SELECT zone, dataset, count(DISTINCT row_key) AS n_before,
       count(DISTINCT row_key) FILTER (erased IS NULL) AS n_after,
       if(has_revenue, coalesce(sum(amount) FILTER (erased IS NULL), 0), NULL) AS revenue
FROM datasets LEFT JOIN stored USING (zone, dataset) LEFT JOIN gone USING (client_id)
GROUP BY zone, dataset, has_revenue
