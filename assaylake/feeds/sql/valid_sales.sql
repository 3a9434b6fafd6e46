SELECT line_id, received_at, transaction_id, day AS sale_date, client_id, product,
       amount AS price, units AS quantity, (amount::DECIMAL(29, 2) * units)::DECIMAL(29, 2) AS total
FROM judged_sales
WHERE failed_rules = ''
