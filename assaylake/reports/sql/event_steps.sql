SELECT event_type, successor, count(*) AS count
FROM (
    SELECT event_type, if(lead(ts) OVER by_user <= ts + INTERVAL 30 MINUTE,
                          lead(event_type) OVER by_user, NULL) AS successor
    FROM valid_events
    WINDOW by_user AS (PARTITION BY user_id ORDER BY ts, line_id)
)
GROUP BY ALL
