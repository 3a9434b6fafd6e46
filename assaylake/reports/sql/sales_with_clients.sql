SELECT * FROM silver_sales JOIN crm_clients USING (client_id)
