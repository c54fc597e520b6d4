SELECT production_run_id, work_order_id, actual_quantity, scrap_quantity, run_date
FROM clean_runs
