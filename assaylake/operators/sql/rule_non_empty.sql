SELECT line_id, product, coalesce(length(product) > 0, false) AS passed FROM sales_feed
