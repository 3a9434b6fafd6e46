SELECT (row_number() OVER (ORDER BY client_id))::INT AS position, * FROM crm_clients
QUALIFY position <= 20
