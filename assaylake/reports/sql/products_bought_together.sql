WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS own FROM visit_items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_visits,
       n_visits / a.own AS confidence,
       n_visits * (SELECT max(visit) FROM items) / (a.own * b.own) AS lift
FROM items a JOIN items b ON a.visit = b.visit AND a.product < b.product
GROUP BY a.product, b.product, a.own, b.own
HAVING n_visits >= 3
