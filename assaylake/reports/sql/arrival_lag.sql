SELECT feed, batch_date, count(*) AS n_rows,
       count(*) FILTER (own_time::DATE < batch_date) AS n_late,
       count(*) FILTER (seconds < 0) AS n_early,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(count(*) * 95 + 99) // 100] AS p95_lag,
       max(seconds) AS max_lag
FROM (SELECT *, (floor(epoch(received_at)) - floor(epoch(own_time)))::BIGINT AS seconds
      FROM judged_rows WHERE is_valid)
GROUP BY feed, batch_date
