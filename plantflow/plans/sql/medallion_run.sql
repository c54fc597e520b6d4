WITH master_data AS (
    SELECT (SELECT count(*) FROM plants) + (SELECT count(*) FROM products) + (SELECT count(*) FROM suppliers) AS rows
)
SELECT 1 AS stage_no, 'bronze' AS stage, 'succeeded' AS status, 7 AS tables_written,
       rows + (SELECT count(*) FROM judged_rows) AS rows_written
FROM master_data
UNION ALL
SELECT 2, 'silver', 'succeeded', 11,
       rows + (SELECT count(dq_reason) FROM judged_rows)
            + (SELECT count(*) FROM clean_orders) + (SELECT count(*) FROM clean_runs)
            + (SELECT count(*) FROM clean_inspections) + (SELECT count(*) FROM clean_stock)
FROM master_data
UNION ALL
SELECT 3, 'gold', 'succeeded', 3,
       (SELECT count(*) FROM gold_production) + (SELECT count(*) FROM gold_quality) + (SELECT count(*) FROM gold_stock)
