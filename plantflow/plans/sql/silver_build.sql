SELECT 'silver_plants' AS table_name, count(*) AS row_count FROM plants
UNION ALL SELECT 'silver_products', count(*) FROM products
UNION ALL SELECT 'silver_suppliers', count(*) FROM suppliers
UNION ALL SELECT 'silver_workorders', count(*) FROM clean_orders
UNION ALL SELECT 'silver_workorders_quarantine', count(dq_reason) FROM judged_orders
UNION ALL SELECT 'silver_productionruns', count(*) FROM clean_runs
UNION ALL SELECT 'silver_productionruns_quarantine', count(dq_reason) FROM judged_runs
UNION ALL SELECT 'silver_qualityinspections', count(*) FROM clean_inspections
UNION ALL SELECT 'silver_qualityinspections_quarantine', count(dq_reason) FROM judged_inspections
UNION ALL SELECT 'silver_inventory', count(*) FROM clean_stock
UNION ALL SELECT 'silver_inventory_quarantine', count(dq_reason) FROM judged_stock
