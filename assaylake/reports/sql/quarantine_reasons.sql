SELECT reason, rule, count(*) AS n_failed, count(*) FILTER (rule = failed_rules) AS n_only,
       n_rows, reason_rank
FROM (SELECT *, unnest(string_split(failed_rules, ',')) AS rule FROM judged_rows WHERE NOT is_valid)
JOIN reasons_ranked USING (reason)
GROUP BY ALL
