SELECT member.key AS field,
       CASE member.type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer'
            WHEN 'UBIGINT' THEN 'integer'
            WHEN 'DOUBLE' THEN if(regexp_full_match(member.value, '-?\d+'), 'integer', 'float')
            ELSE lower(member.type) END AS json_type,
       count(*) AS n_lines,
       min(received_at)::DATE AS first_batch, max(received_at)::DATE AS last_batch
FROM event_fields, json_each(object) AS member
GROUP BY ALL
