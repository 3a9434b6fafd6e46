WITH calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM daily_sales
), filled AS (
    SELECT day::DATE AS day, coalesce(revenue, 0) AS revenue, coalesce(n_sales, 0) AS n_sales
    FROM calendar LEFT JOIN daily_sales USING (day)
)
SELECT *, avg(revenue) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d_avg,
       sum(revenue) OVER (PARTITION BY date_trunc('month', day) ORDER BY day) AS month_to_date,
       100 * (revenue - lag(revenue, 7) OVER by_day)::DOUBLE
           / nullif(lag(revenue, 7) OVER by_day, 0) AS week_change_pct
FROM filled
WINDOW by_day AS (ORDER BY day)
