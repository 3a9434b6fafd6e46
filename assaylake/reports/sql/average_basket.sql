SELECT average_basket FROM business_kpis
