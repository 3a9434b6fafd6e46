SELECT client_id, name, country, segment FROM crm_clients
