WITH names AS (
    SELECT unnest(['transaction_id', 'sale_date', 'client_id', 'product', 'price', 'quantity'])
               AS column_name, unnest(range(6)) AS place
), counts AS (
    SELECT place, value, count(*) AS n
    FROM (SELECT unnest(range(6)) AS place,
                 unnest([transaction_id::VARCHAR, sale_date, client_id::VARCHAR,
                         product, price, quantity]) AS value
          FROM sales_feed)
    GROUP BY ALL
)
SELECT column_name, coalesce(max(n) FILTER (value IS NULL), 0) AS n_null,
       coalesce(max(n) FILTER (value = ''), 0) AS n_empty, count(value) AS n_distinct,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       any_value(value ORDER BY n DESC, value) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM names LEFT JOIN counts USING (place)
GROUP BY column_name
