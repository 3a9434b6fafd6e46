SELECT id + 1 AS gap_start, next_id - 1 AS gap_end,
       (next_id::HUGEINT - id - 1)::DECIMAL(20, 0) AS n_missing
FROM (SELECT transaction_id AS id, lead(transaction_id) OVER (ORDER BY transaction_id) AS next_id
      FROM sales_feed WHERE transaction_id IS NOT NULL)
WHERE next_id::HUGEINT - id > 1
