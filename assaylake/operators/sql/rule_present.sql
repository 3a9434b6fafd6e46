SELECT line_id, client_id, client_id IS NOT NULL AS passed FROM sales_feed
