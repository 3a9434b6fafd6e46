SELECT figures.*, revenue_text, transactions_text, basket_text
FROM (SELECT coalesce(sum(total), 0) AS total_revenue, count(*) AS n_transactions,
             coalesce(avg(total), 0) AS average_basket, count(DISTINCT product) AS n_products
      FROM valid_sales) AS figures
JOIN kpi_texts ON batch_date IS NULL
