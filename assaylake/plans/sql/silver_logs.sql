SELECT ts, level, service FROM valid_logs
