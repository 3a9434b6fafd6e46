SELECT line_id, received_at::DATE AS batch_date, transaction_id, sale_date, client_id, product,
       price, quantity, 'invalid_sale' AS quarantine_reason, failed_rules
FROM judged_sales
WHERE failed_rules <> ''
