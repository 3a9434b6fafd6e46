SELECT length(product)::INT AS length, count(*) AS n_rows FROM sales_feed GROUP BY ALL
