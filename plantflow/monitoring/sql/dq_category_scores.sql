WITH verdicts (table_name, category, recorded_at, fails) AS (
    SELECT 'silver_workorders', 'completeness', recorded_at, first_broken FROM judged_orders
    UNION ALL SELECT 'silver_workorders', 'validity', recorded_at, second_broken OR third_broken FROM judged_orders
    UNION ALL SELECT 'silver_productionruns', 'validity', recorded_at, first_broken OR second_broken FROM judged_runs
    UNION ALL SELECT 'silver_productionruns', 'integrity', recorded_at, third_broken FROM judged_runs
    UNION ALL SELECT 'silver_qualityinspections', 'completeness', recorded_at, first_broken FROM judged_inspections
    UNION ALL SELECT 'silver_qualityinspections', 'validity', recorded_at, second_broken FROM judged_inspections
    UNION ALL SELECT 'silver_qualityinspections', 'integrity', recorded_at, third_broken FROM judged_inspections
    UNION ALL SELECT 'silver_inventory', 'validity', recorded_at, first_broken FROM judged_stock
    UNION ALL SELECT 'silver_inventory', 'integrity', recorded_at, second_broken OR third_broken FROM judged_stock
)
SELECT table_name, date_trunc('month', recorded_at)::DATE AS month, category,
       count(*) FILTER (fails) AS failing_rows, count(*) AS rows_checked, 1 - failing_rows / rows_checked AS score
FROM verdicts GROUP BY 1, 2, 3
