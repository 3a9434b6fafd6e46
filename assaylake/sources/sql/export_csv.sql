SELECT concat(transaction_id, ',', sale_date, ',', client_id, ',',
              if(regexp_matches(name, '[,"]'), '"' || replace(name, '"', '""') || '"', name),
              ',', price, ',', quantity) AS record
FROM (SELECT *, regexp_replace(product, '[\r\n]', ' ', 'g') AS name FROM valid_sales)
