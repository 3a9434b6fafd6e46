SELECT total_revenue FROM business_kpis
