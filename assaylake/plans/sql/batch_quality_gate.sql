WITH batches AS (
    SELECT feed, batch_date, count(*) AS n_total, count(*) FILTER (is_valid) AS n_valid
    FROM judged_rows
    GROUP BY ALL
), worst AS (
    SELECT feed, batch_date, worst_rule
    FROM (SELECT *, unnest(string_split(failed_rules, ',')) AS worst_rule
          FROM judged_rows WHERE NOT is_valid)
    GROUP BY feed, batch_date, worst_rule
    QUALIFY row_number() OVER (PARTITION BY feed, batch_date ORDER BY count(*) DESC, worst_rule) = 1
)
SELECT feed, batch_date, n_total, n_valid, 100 * n_valid / n_total AS health_pct,
       if(health_pct < 80, 'hold', 'pass') AS verdict, worst_rule,
       if(health_pct < 80, 0, n_valid) AS n_published
FROM batches LEFT JOIN worst USING (feed, batch_date)
