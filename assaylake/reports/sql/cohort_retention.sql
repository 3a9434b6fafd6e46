SELECT cohort, date_diff('month', cohort, sale_date)::INT AS months_since,
       count(DISTINCT client_id) AS n_active,
       first(n_active) OVER (PARTITION BY cohort ORDER BY months_since) AS cohort_size,
       100 * n_active / cohort_size AS retention_pct, sum(total) AS revenue
FROM (SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY client_id))::DATE AS cohort
      FROM valid_sales)
GROUP BY cohort, months_since
