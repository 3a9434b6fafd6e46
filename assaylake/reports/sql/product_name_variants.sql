SELECT product, first(product) OVER (PARTITION BY form ORDER BY n_sales DESC, product) AS canonical,
       n_sales, revenue
FROM (
    SELECT product, count(*) AS n_sales, sum(total) AS revenue,
           trim(regexp_replace(lower(nfc_normalize(product)), ' +', ' ', 'g'), ' ') AS form
    FROM valid_sales
    GROUP BY product
)
QUALIFY count(*) OVER (PARTITION BY form) > 1
