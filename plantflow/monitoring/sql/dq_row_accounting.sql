SELECT *, bronze_rows - clean_rows - quarantined_rows AS vanished_rows
FROM (
    SELECT 'workorders' AS table_name, count(*) AS bronze_rows, (SELECT count(*) FROM clean_orders) AS clean_rows,
           count(dq_reason) AS quarantined_rows
    FROM judged_orders
    UNION ALL SELECT 'productionruns', count(*), (SELECT count(*) FROM clean_runs), count(dq_reason)
    FROM judged_runs
    UNION ALL SELECT 'qualityinspections', count(*), (SELECT count(*) FROM clean_inspections), count(dq_reason)
    FROM judged_inspections
    UNION ALL SELECT 'inventory', count(*), (SELECT count(*) FROM clean_stock), count(dq_reason)
    FROM judged_stock
)
