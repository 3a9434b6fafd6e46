SELECT * FROM crm_clients
