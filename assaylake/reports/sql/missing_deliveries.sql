WITH uploads AS (
    SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS n FROM judged_rows
    GROUP BY ALL
), calendar AS (
    SELECT feed,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM uploads GROUP BY feed
)
SELECT feed, hour_start, coalesce(n, 0) AS n_rows,
       quantile_disc(coalesce(n, 0), 0.5)
           OVER (PARTITION BY feed, isodow(hour_start), hour(hour_start)) AS usual_rows,
       if(n_rows = 0, 'missing', 'short') AS status
FROM calendar LEFT JOIN uploads USING (feed, hour_start)
QUALIFY usual_rows >= 5 AND 4 * n_rows < usual_rows
