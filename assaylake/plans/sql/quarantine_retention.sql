SELECT feed, batch_date, latest - batch_date >= 30 AS expired, count(*) AS n_rejected,
       if(expired, 0, count(*)) AS n_stored
FROM (SELECT *, max(batch_date) OVER (PARTITION BY feed) AS latest FROM judged_rows)
WHERE NOT is_valid
GROUP BY feed, batch_date, latest
