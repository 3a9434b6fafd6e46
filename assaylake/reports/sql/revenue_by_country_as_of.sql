SELECT date_trunc('month', sale_date)::DATE AS month, country, sum(total) AS revenue,
       count(*) AS n_sales
FROM (
    SELECT * FROM valid_sales JOIN client_states USING (client_id)
    WHERE edited_at IS NULL OR edited_at <= sale_date::TIMESTAMP
    QUALIFY 1 = row_number() OVER (
        PARTITION BY line_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC)
)
WHERE NOT deleted
GROUP BY ALL
