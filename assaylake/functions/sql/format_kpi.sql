SELECT * FROM kpi_texts WHERE batch_date IS NOT NULL
