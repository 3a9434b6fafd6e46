-- The distinct products of each visit, with the visits numbered from 1.
SELECT DISTINCT dense_rank() OVER (ORDER BY client_id, sale_date) AS visit, product FROM valid_sales
