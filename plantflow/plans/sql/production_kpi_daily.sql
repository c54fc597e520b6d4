SELECT * FROM production_kpis
