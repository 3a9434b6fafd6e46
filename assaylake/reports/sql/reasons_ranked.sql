SELECT (row_number() OVER (ORDER BY count(*) DESC, reason))::INT AS reason_rank, reason,
       count(*) AS n_rows
FROM judged_rows
WHERE NOT is_valid
GROUP BY reason
