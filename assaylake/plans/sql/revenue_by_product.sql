SELECT product, sum(total) AS revenue FROM valid_sales GROUP BY product
