SELECT batch_date, count(*) AS n_rows, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM quarantine_sales
WHERE batch_date > (SELECT min(received_at)::DATE FROM sales_feed)
GROUP BY batch_date
