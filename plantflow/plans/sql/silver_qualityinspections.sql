SELECT inspection_id, production_run_id, defect_type, defect_count, inspection_date
FROM clean_inspections
