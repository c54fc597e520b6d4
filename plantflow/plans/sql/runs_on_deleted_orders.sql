WITH dated AS (
    SELECT production_run_id, work_order_id, actual_quantity, scrap_quantity, run_date,
           (SELECT CASE WHEN is_deleted THEN changed_at::DATE END FROM workorder_changes c
            WHERE c.work_order_id = r.work_order_id AND changed_at < run_date
            ORDER BY changed_at DESC, change_id DESC LIMIT 1) AS deleted_on
    FROM productionruns r
)
SELECT * FROM dated WHERE deleted_on IS NOT NULL
