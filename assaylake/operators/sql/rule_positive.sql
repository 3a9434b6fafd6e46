SELECT line_id, price, coalesce(amount > 0, false) AS passed FROM judged_sales
