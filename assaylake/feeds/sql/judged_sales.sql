-- Every sale with its typed values and the rules it fails.
WITH typed AS (
    SELECT s.*, t.day,
           TRY_CAST(regexp_extract(
               price, '^[[:space:]]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[[:space:]]*$', 1
           ) AS DECIMAL(18, 2)) AS amount,
           TRY_CAST(regexp_extract(quantity, '^[[:space:]]*([+-]?\d+)[[:space:]]*$', 1) AS INT)
               AS units
    FROM sales_feed s LEFT JOIN time_values t ON t.text = s.sale_date
)
SELECT *, concat_ws(',',
           if(amount > 0, NULL, 'price_positive'),
           if(units > 0, NULL, 'quantity_positive'),
           if(product <> '', NULL, 'product_non_empty'),
           if(client_id IS NOT NULL, NULL, 'client_present'),
           if(day IS NOT NULL, NULL, 'date_parses')) AS failed_rules
FROM typed
