SELECT line_id, price, quantity, total FROM valid_sales
