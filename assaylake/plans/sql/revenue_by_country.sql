SELECT country, sum(total) AS revenue FROM sales_with_clients GROUP BY country
