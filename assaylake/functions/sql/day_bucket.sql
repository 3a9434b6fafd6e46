SELECT line_id, sale_date, sale_date::TIMESTAMP AS day FROM valid_sales
