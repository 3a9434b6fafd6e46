SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events,
       count(*) FILTER (event_type = 'purchase') AS n_purchases
FROM session_events
GROUP BY user_id, session
