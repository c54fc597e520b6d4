WITH runs_after AS (
    SELECT * FROM productionruns SEMI JOIN clean_orders_after_changes USING (work_order_id)
    WHERE actual_quantity >= 0 AND scrap_quantity >= 0
),
inspections_after AS (
    SELECT * FROM qualityinspections SEMI JOIN runs_after USING (production_run_id) WHERE defect_count >= 0
),
earlier (table_name, record_id) AS (
    SELECT 'workorders', work_order_id FROM clean_orders
    UNION ALL SELECT 'productionruns', production_run_id FROM clean_runs
    UNION ALL SELECT 'qualityinspections', inspection_id FROM clean_inspections
),
later (table_name, record_id) AS (
    SELECT 'workorders', work_order_id FROM clean_orders_after_changes
    UNION ALL SELECT 'productionruns', production_run_id FROM runs_after
    UNION ALL SELECT 'qualityinspections', inspection_id FROM inspections_after
)
SELECT table_name, record_id, 'admitted' AS movement, count(*) AS row_count
FROM later ANTI JOIN earlier USING (table_name, record_id) GROUP BY ALL
UNION ALL
SELECT table_name, record_id, 'withdrawn', count(*)
FROM earlier ANTI JOIN later USING (table_name, record_id) GROUP BY ALL
