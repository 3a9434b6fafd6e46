SELECT line_id, sale_date, day IS NOT NULL AS passed FROM judged_sales
