SELECT line_id, product, price, usual_price,
       CASE WHEN price >= usual_price::DECIMAL(29, 2) * 5 THEN 'high'
            WHEN price::DECIMAL(29, 2) * 5 <= usual_price THEN 'low' END AS direction
FROM valid_sales
JOIN (SELECT product, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual_price
      FROM valid_sales GROUP BY product) USING (product)
WHERE direction IS NOT NULL
