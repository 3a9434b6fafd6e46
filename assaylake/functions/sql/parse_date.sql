SELECT line_id, sale_date, day FROM judged_sales
