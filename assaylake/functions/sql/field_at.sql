SELECT service, count(*) AS n_lines FROM log_fields GROUP BY service
