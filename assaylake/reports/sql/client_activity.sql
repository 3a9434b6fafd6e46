SELECT client_id, count(*) AS n_sales, sum(total) AS revenue, count(DISTINCT sale_date) AS n_days,
       (max(max(sale_date)) OVER () - max(sale_date))::INT AS recency_days
FROM valid_sales
GROUP BY client_id
