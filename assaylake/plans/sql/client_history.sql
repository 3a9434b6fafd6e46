WITH counted AS (
    SELECT *, if(deleted, NULL, json_array(name, country, segment)::VARCHAR) AS state
    FROM client_states
    QUALIFY row_number() OVER (PARTITION BY client_id, edited_at ORDER BY edit_id DESC) = 1
), changes AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY client_id ORDER BY edited_at NULLS FIRST)
)
SELECT client_id, (count(state) OVER by_time)::INT AS version, name, country, segment,
       edited_at AS valid_from, lead(edited_at) OVER by_time AS valid_to
FROM changes
WINDOW by_time AS (PARTITION BY client_id ORDER BY edited_at NULLS FIRST)
QUALIFY NOT deleted
