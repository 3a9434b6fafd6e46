SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY revenue DESC, product))::INT AS position,
       product, revenue,
       100 * revenue::DOUBLE / sum(revenue) OVER (PARTITION BY country) AS share_pct
FROM (SELECT country, product, sum(total) AS revenue FROM sales_with_clients GROUP BY ALL)
QUALIFY position <= 5
