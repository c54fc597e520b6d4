WITH facts (table_name, date, plant_id, product_id, defect_type) AS (
    SELECT 'fact_quality_daily', date, plant_id, product_id, left(defect_type, 100) FROM gold_quality
    UNION ALL SELECT 'fact_production_daily', date, plant_id, product_id, NULL FROM gold_production
    UNION ALL SELECT 'fact_inventory_snapshot', date, plant_id, product_id, NULL FROM gold_stock
),
faults (table_name, check_name) AS (
    SELECT 'dim_date', 'duplicate_key' FROM gold_dates GROUP BY date HAVING count(*) > 1
    UNION ALL SELECT 'dim_plant', 'duplicate_key' FROM plant_dimension GROUP BY plant_id HAVING count(*) > 1
    UNION ALL SELECT 'dim_product', 'duplicate_key' FROM product_dimension GROUP BY product_id HAVING count(*) > 1
    UNION ALL SELECT table_name, 'missing_date' FROM facts ANTI JOIN gold_dates USING (date)
    UNION ALL SELECT table_name, 'missing_plant' FROM facts ANTI JOIN plant_dimension USING (plant_id)
    UNION ALL SELECT table_name, 'missing_product' FROM facts ANTI JOIN product_dimension USING (product_id)
    UNION ALL SELECT table_name, 'duplicate_grain' FROM facts
              GROUP BY table_name, date, plant_id, product_id, defect_type HAVING count(*) > 1
),
checks (table_name, check_name) AS (
    SELECT unnest(['dim_date', 'dim_plant', 'dim_product']), 'duplicate_key'
    UNION ALL
    SELECT fact, unnest(['missing_date', 'missing_plant', 'missing_product', 'duplicate_grain'])
    FROM (SELECT unnest(['fact_production_daily', 'fact_quality_daily', 'fact_inventory_snapshot']) AS fact)
)
SELECT table_name, check_name, count(faults.check_name) AS violations
FROM checks LEFT JOIN faults USING (table_name, check_name) GROUP BY ALL
