WITH records (table_name, record_id, content) AS (
    SELECT 'plants', plant_id, [plant_name, plant_location] FROM plants
    UNION ALL SELECT 'products', product_id, [product_name, category] FROM products
    UNION ALL SELECT 'suppliers', supplier_id, [supplier_name, supplier_region] FROM suppliers
    UNION ALL SELECT 'workorders', work_order_id,
        [product_id::TEXT, plant_id::TEXT, planned_quantity::TEXT, planned_start_date::TEXT, planned_end_date::TEXT]
    FROM workorders
    UNION ALL SELECT 'productionruns', production_run_id,
        [work_order_id::TEXT, actual_quantity::TEXT, scrap_quantity::TEXT, run_date::TEXT]
    FROM productionruns
    UNION ALL SELECT 'qualityinspections', inspection_id,
        [production_run_id::TEXT, defect_type, defect_count::TEXT, inspection_date::TEXT]
    FROM qualityinspections
    UNION ALL SELECT 'inventory', inventory_id,
        [product_id::TEXT, plant_id::TEXT, quantity_on_hand::TEXT, last_updated::TEXT]
    FROM inventory
)
SELECT table_name, record_id, count(*) AS row_count, count(DISTINCT content) AS versions,
       CASE WHEN versions = 1 THEN 'copy' ELSE 'conflict' END AS kind
FROM records GROUP BY table_name, record_id HAVING count(*) > 1
