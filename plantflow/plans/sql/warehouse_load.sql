SELECT 'dim_plant' AS object_name, 'table' AS object_type, count(*) AS row_count FROM plant_dimension
UNION ALL SELECT 'dim_product', 'table', count(*) FROM product_dimension
UNION ALL SELECT 'dim_date', 'table', count(*) FROM gold_dates
UNION ALL SELECT 'fact_production_daily', 'table', count(*) FROM gold_production
UNION ALL SELECT 'fact_quality_daily', 'table', count(*) FROM gold_quality
UNION ALL SELECT 'fact_inventory_snapshot', 'table', count(*) FROM gold_stock
UNION ALL SELECT 'vw_production_kpi_daily', 'view', count(*) FROM production_kpis
