SELECT 'Plants' AS table_name, count(*) AS total_rows FROM plants
UNION ALL SELECT 'Products', count(*) FROM products
UNION ALL SELECT 'Suppliers', count(*) FROM suppliers
UNION ALL SELECT 'WorkOrders', count(*) FROM workorders
UNION ALL SELECT 'ProductionRuns', count(*) FROM productionruns
UNION ALL SELECT 'QualityInspections', count(*) FROM qualityinspections
UNION ALL SELECT 'Inventory', count(*) FROM inventory
