SELECT production_run_id, work_order_id, actual_quantity, scrap_quantity, run_date, dq_reason
FROM judged_runs WHERE dq_reason IS NOT NULL
