SELECT day, coalesce(sum(total), 0) AS revenue, count(total) AS n_sales,
       count(user_id) AS n_events, count(DISTINCT user_id) AS n_users,
       count(*) FILTER (event_type = 'purchase') AS n_purchases,
       count(level) AS n_logs, count(*) FILTER (level = 'ERROR') AS n_errors,
       count(reason) AS n_rejected
FROM (
    SELECT sale_date AS day, total FROM valid_sales
    UNION ALL BY NAME SELECT ts::DATE AS day, user_id, event_type FROM valid_events
    UNION ALL BY NAME SELECT ts::DATE AS day, level FROM valid_logs
    UNION ALL BY NAME SELECT batch_date AS day, reason FROM judged_rows WHERE NOT is_valid
)
GROUP BY day
