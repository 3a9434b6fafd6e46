WITH repairs AS (
    SELECT *,
           if(regexp_full_match(sale_date, '\d\d/\d\d/\d{4}') AND sale_date NOT LIKE '%0000',
              try_strptime(sale_date, '%d/%m/%Y')::DATE, NULL) AS new_day,
           if(regexp_full_match(price, '\d+,\d\d?'),
              TRY_CAST(replace(price, ',', '.') AS DECIMAL(18, 2)), NULL) AS new_amount
    FROM judged_sales
    WHERE failed_rules <> ''
)
SELECT line_id, transaction_id, coalesce(new_day, day) AS sale_date, client_id, product,
       coalesce(new_amount, amount) AS price, units AS quantity,
       (coalesce(new_amount, amount)::DECIMAL(29, 2) * units)::DECIMAL(29, 2) AS total,
       concat_ws(',', if(new_day IS NULL, NULL, 'sale_date'),
                 if(new_amount IS NULL, NULL, 'price')) AS repaired
FROM repairs
WHERE coalesce(new_day, day) IS NOT NULL AND coalesce(new_amount, amount) > 0 AND units > 0
  AND product <> '' AND client_id IS NOT NULL
