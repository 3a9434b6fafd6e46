SELECT client_id, name, country, segment, edit_id AS last_edit_id
FROM client_states
QUALIFY NOT deleted AND 1 = row_number() OVER (
    PARTITION BY client_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
