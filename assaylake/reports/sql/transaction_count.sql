SELECT n_transactions FROM business_kpis
