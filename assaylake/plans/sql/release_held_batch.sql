WITH decided AS (
    SELECT feed, batch_date, n_total, n_valid,
           if(batch_date = min(batch_date) FILTER (verdict = 'hold') OVER (PARTITION BY feed),
              'released', verdict) AS outcome
    FROM batch_quality_gate
), takings AS (
    SELECT received_at::DATE AS batch_date, sum(total) AS taken FROM valid_sales GROUP BY ALL
)
SELECT feed, batch_date, outcome AS verdict, if(outcome = 'hold', 0, n_valid) AS n_silver,
       if(outcome = 'hold', 0, n_total - n_valid) AS n_quarantined,
       if(outcome = 'hold', n_total, 0) AS n_held,
       if(feed = 'sales', if(outcome = 'hold', 0, coalesce(taken, 0)), NULL) AS revenue
FROM decided LEFT JOIN takings USING (batch_date)
