SELECT *, 'incomplete_client' AS quarantine_reason,
       concat_ws(',', if(name <> '', NULL, 'name_non_empty'),
                 if(country <> '', NULL, 'country_non_empty'),
                 if(segment <> '', NULL, 'segment_non_empty')) AS failed_rules
FROM crm_clients
WHERE failed_rules <> ''
