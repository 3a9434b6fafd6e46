SELECT *, if(name <> '' AND country <> '' AND segment <> '', 'complete', 'incomplete') AS side
FROM crm_clients
