SELECT sale_date AS day, sum(total) AS revenue,
       sum(if(country IS NOT NULL, total, 0)) AS with_country,
       sum(if(c.client_id IS NOT NULL AND country IS NULL, total, 0)) AS without_country,
       sum(if(c.client_id IS NULL, total, 0)) AS unknown_client,
       count(*) FILTER (c.client_id IS NULL) AS n_unknown
FROM valid_sales s LEFT JOIN crm_clients c ON c.client_id = s.client_id
GROUP BY sale_date
