SELECT *, 'Unknown' AS dq_reason
FROM (
    SELECT 'workorders' AS table_name, work_order_id AS record_id,
           concat_ws(',', CASE WHEN planned_start_date IS NULL THEN 'planned_start_date' END,
                          CASE WHEN planned_end_date IS NULL THEN 'planned_end_date' END) AS null_columns
    FROM judged_orders WHERE dq_reason IS NULL
    UNION ALL
    SELECT 'productionruns', production_run_id,
           concat_ws(',', CASE WHEN actual_quantity IS NULL THEN 'actual_quantity' END,
                          CASE WHEN scrap_quantity IS NULL THEN 'scrap_quantity' END)
    FROM judged_runs WHERE dq_reason IS NULL
    UNION ALL
    SELECT 'inventory', inventory_id, CASE WHEN quantity_on_hand IS NULL THEN 'quantity_on_hand' END
    FROM judged_stock WHERE dq_reason IS NULL
)
WHERE null_columns <> ''
