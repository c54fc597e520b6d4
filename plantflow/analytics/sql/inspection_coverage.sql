WITH marked AS (
    SELECT DISTINCT plant_id, product_id, production_run_id,
           production_run_id IN (SELECT production_run_id FROM qualityinspections WHERE defect_count >= 0) AS inspected,
           production_run_id IN (SELECT production_run_id FROM qualityinspections WHERE defect_count > 0) AS faulty
    FROM production_rows
)
SELECT plant_id, product_id, count(*) AS runs, count(*) FILTER (inspected) AS inspected_runs,
       count(*) FILTER (inspected AND faulty IS NOT TRUE) AS defect_free_runs,
       inspected_runs / runs AS coverage, defect_free_runs / nullif(inspected_runs, 0) AS pass_rate
FROM marked GROUP BY plant_id, product_id
