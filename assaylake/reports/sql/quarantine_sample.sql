SELECT (row_number() OVER (ORDER BY received_at, line_id))::INT AS position, line_id,
       transaction_id, sale_date, client_id, product, price, quantity,
       'invalid_sale' AS quarantine_reason
FROM judged_sales
WHERE failed_rules <> ''
QUALIFY position <= 20
