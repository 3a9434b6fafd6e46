SELECT * FROM daily_sales ORDER BY day
