WITH sessions AS (
    SELECT min(ts)::DATE AS day, viewed,
           min(ts) FILTER (event_type = 'add_to_cart' AND ts >= viewed) AS carted,
           max(ts) FILTER (event_type = 'purchase') AS purchased
    FROM (SELECT *, min(ts) FILTER (event_type = 'view') OVER (PARTITION BY user_id, session)
                        AS viewed
          FROM session_events)
    GROUP BY user_id, session, viewed
)
SELECT day, count(*) AS n_sessions, count(viewed) AS n_viewed, count(carted) AS n_carted,
       count(*) FILTER (purchased >= carted) AS n_purchased,
       100 * n_purchased / nullif(n_viewed, 0) AS conversion_pct
FROM sessions
GROUP BY day
