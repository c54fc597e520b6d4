SELECT inspection_id, production_run_id, defect_type, defect_count, inspection_date, dq_reason
FROM judged_inspections WHERE dq_reason IS NOT NULL
