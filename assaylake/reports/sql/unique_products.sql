SELECT n_products FROM business_kpis
