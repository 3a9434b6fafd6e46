SELECT line_id, transaction_id,
       if(defect = 'sale_date', 'not-a-date', sale_date) AS sale_date,
       if(defect = 'client_id', NULL, client_id) AS client_id,
       if(defect = 'product', NULL, product) AS product,
       if(defect = 'price', '-10', price) AS price,
       if(defect = 'quantity', '0', quantity) AS quantity,
       defect
FROM (SELECT *, ['price', 'quantity', 'product', 'client_id', 'sale_date']
                    [(line_id % 100 + 100) % 100 // 2 + 1] AS defect
      FROM sales_feed)
