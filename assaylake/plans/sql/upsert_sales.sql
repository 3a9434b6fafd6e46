SELECT transaction_id, sale_date, client_id, product, price, quantity, total, line_id,
       min(received_at::DATE) OVER (PARTITION BY transaction_id) AS first_batch
FROM valid_sales
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at DESC, line_id DESC) = 1
