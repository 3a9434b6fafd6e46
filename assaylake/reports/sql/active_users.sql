WITH visits AS (
    SELECT DISTINCT user_id, ts::DATE AS seen, min(ts::DATE) OVER (PARTITION BY user_id) AS since
    FROM valid_events
)
SELECT day, count(*) FILTER (seen = day) AS n_users, count(*) FILTER (since = day) AS n_new,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS n_users_7d,
       count(DISTINCT user_id) AS n_users_28d
FROM (SELECT DISTINCT seen AS day FROM visits) JOIN visits ON seen BETWEEN day - 27 AND day
GROUP BY day
