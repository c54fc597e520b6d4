SELECT 'silver_plants' AS table_name, plant_id AS entity_id, plant_name AS entity_name, plant_location AS attribute
FROM plants
UNION ALL SELECT 'silver_products', product_id, product_name, category FROM products
UNION ALL SELECT 'silver_suppliers', supplier_id, supplier_name, supplier_region FROM suppliers
