SELECT sale_date::TIMESTAMP AS day, sum(total) AS revenue, count(*) AS n_sales
FROM valid_sales
GROUP BY sale_date
