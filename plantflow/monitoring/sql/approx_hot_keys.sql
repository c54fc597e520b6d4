WITH keys (table_name, column_name, key_value) AS (
    SELECT 'workorders', 'product_id', product_id FROM workorders
    UNION ALL SELECT 'productionruns', 'work_order_id', work_order_id FROM productionruns
    UNION ALL SELECT 'qualityinspections', 'production_run_id', production_run_id FROM qualityinspections
    UNION ALL SELECT 'inventory', 'product_id', product_id FROM inventory
),
counts AS (SELECT *, count(*) AS estimated_rows FROM keys WHERE key_value IS NOT NULL GROUP BY ALL)
SELECT *, (sum(estimated_rows) OVER (PARTITION BY table_name))::BIGINT AS total_rows
FROM counts
QUALIFY 100 * estimated_rows >= total_rows
