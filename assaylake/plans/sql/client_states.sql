-- The snapshot and every edit as one list of states; the snapshot's have no time.
SELECT client_id, NULL::TIMESTAMP AS edited_at, NULL::BIGINT AS edit_id, false AS deleted,
       name, country, segment
FROM crm_clients
UNION
SELECT client_id, edited_at, edit_id, op = 'delete', name, country, segment FROM crm_edits
