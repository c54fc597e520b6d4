SELECT 'plants' AS source_table, 'bronze_plants' AS bronze_table, count(*) AS row_count FROM plants
UNION ALL SELECT 'products', 'bronze_products', count(*) FROM products
UNION ALL SELECT 'suppliers', 'bronze_suppliers', count(*) FROM suppliers
UNION ALL SELECT 'workorders', 'bronze_workorders', count(*) FROM workorders
UNION ALL SELECT 'productionruns', 'bronze_productionruns', count(*) FROM productionruns
UNION ALL SELECT 'qualityinspections', 'bronze_qualityinspections', count(*) FROM qualityinspections
UNION ALL SELECT 'inventory', 'bronze_inventory', count(*) FROM inventory
