WITH sound_runs AS (SELECT * FROM productionruns WHERE actual_quantity >= 0 AND scrap_quantity >= 0),
traced AS (
    SELECT *,
           CASE WHEN NOT EXISTS (FROM productionruns r WHERE r.production_run_id = i.production_run_id)
                THEN 'run_missing'
                WHEN production_run_id NOT IN (SELECT production_run_id FROM sound_runs) THEN 'run_rejected'
                WHEN production_run_id NOT IN (
                    SELECT production_run_id FROM sound_runs JOIN workorders USING (work_order_id)
                ) THEN 'order_missing'
                ELSE 'order_rejected' END AS root_cause
    FROM judged_inspections i WHERE defect_count >= 0 AND third_broken
)
SELECT inspection_date, root_cause, count(*) AS inspections, sum(defect_count)::BIGINT AS defects_excluded
FROM traced GROUP BY ALL
