SELECT client_id, revenue, position, 100 * through::DOUBLE / whole AS cumulative_pct,
       CASE WHEN (through - revenue) * 100 < whole * 80 THEN 'A'
            WHEN (through - revenue) * 100 < whole * 95 THEN 'B' ELSE 'C' END AS tier
FROM (
    SELECT *, row_number() OVER ranked AS position, sum(revenue) OVER ranked AS through,
           sum(revenue) OVER () AS whole
    FROM client_activity
    WINDOW ranked AS (ORDER BY revenue DESC, client_id)
)
