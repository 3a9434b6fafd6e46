SELECT level, count(*) AS n_logs FROM valid_logs GROUP BY level
