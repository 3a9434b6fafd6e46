-- The display texts for each batch and, with a null batch, for all of them together.
-- a / b rounded half to even is (2a + b) // 2b, less one when 2a % 4b = b.
WITH totals AS (
    SELECT received_at::DATE AS batch_date, count(*) AS n_total,
           count(*) FILTER (failed_rules = '') AS n,
           coalesce(sum((amount::DECIMAL(29, 2) * 100)::HUGEINT * units)
                        FILTER (failed_rules = ''), 0) AS cents
    FROM judged_sales
    GROUP BY ROLLUP (batch_date)
), rounded AS (
    SELECT *, (cents + 50) // 100 - (cents % 200 = 50)::INT AS euros,
           if(n = 0, 0, (2 * cents + n) // (2 * n) - (2 * cents % (4 * n) = n)::INT) AS basket,
           if(n_total = 0, NULL, (2000 * n + n_total) // (2 * n_total)
                                     - (2000 * n % (4 * n_total) = n_total)::INT) AS per_mille
    FROM totals
)
SELECT batch_date,
       reverse(rtrim(regexp_replace(reverse(euros::VARCHAR), '\d{3}', '\0,', 'g'), ',')) || ' €'
           AS revenue_text,
       format('{:,}', n) AS transactions_text,
       concat(basket // 100, '.', lpad((basket % 100)::VARCHAR, 2, '0'), ' €') AS basket_text,
       concat(per_mille // 10, '.', per_mille % 10, '%') AS health_text
FROM rounded
