SELECT client_id, count(*) AS n_sales, sum(total) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale,
       client_id IN (SELECT client_id FROM crm_edits) AS in_edits
FROM valid_sales ANTI JOIN crm_clients USING (client_id)
GROUP BY client_id
