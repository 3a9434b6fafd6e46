SELECT sale_date::TIMESTAMP AS day, sum(total) AS revenue, count(*) AS n_sales,
       CASE WHEN max(received_at) < '2026-06-01' THEN 'kept'
            WHEN min(received_at) >= '2026-06-01' THEN 'added' ELSE 'restated' END AS change
FROM valid_sales
GROUP BY sale_date
