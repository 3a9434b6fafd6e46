SELECT i.feed, n_rows AS n_bronze, n_rows - count(j.feed) AS n_silver,
       count(j.feed) AS n_quarantined
FROM ingested_rows i LEFT JOIN judged_rows j ON j.feed = i.feed AND NOT j.is_valid
GROUP BY i.feed, n_rows
