SELECT grouping(month, country, segment, product)::INT AS rolled_up,
       month, country, segment, product,
       sum(total) AS revenue, count(*) AS n_sales, count(DISTINCT client_id) AS n_clients
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS month FROM sales_with_clients)
GROUP BY CUBE (month, country, segment, product)
HAVING count(*) > 0
