-- Grows each frequent set by one later product, within the visits that hold it.
WITH RECURSIVE sets(visit, members, n_visits, n_all) AS (
    SELECT visit, [product], count(*) OVER (PARTITION BY product), max(visit) OVER ()
    FROM visit_items
    UNION ALL
    SELECT visit, list_append(members, product),
           count(*) OVER (PARTITION BY members, product), n_all
    FROM sets JOIN visit_items USING (visit)
    WHERE product > members[-1] AND n_visits >= 3 AND n_visits * 500 >= n_all
)
SELECT array_to_string(members, ' | ') AS products, len(members)::INT AS set_size, n_visits,
       100 * n_visits / n_all AS support_pct
FROM sets
WHERE len(members) > 1 AND n_visits >= 3 AND n_visits * 500 >= n_all
GROUP BY members, n_visits, n_all
