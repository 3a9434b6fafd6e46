SELECT n_fields::INT AS n_fields, count(*) AS n_lines FROM log_fields GROUP BY ALL
