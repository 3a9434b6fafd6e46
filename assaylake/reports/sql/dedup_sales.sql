SELECT *, if(transaction_id IS NULL, 1, count(*) OVER (PARTITION BY transaction_id)) AS n_versions
FROM (
    SELECT first(line_id ORDER BY received_at, line_id) AS line_id,
           transaction_id, sale_date, client_id, product, price, quantity, total,
           count(*) AS n_copies
    FROM valid_sales
    GROUP BY transaction_id, sale_date, client_id, product, price, quantity, total,
             if(transaction_id IS NULL, line_id, NULL)
)
