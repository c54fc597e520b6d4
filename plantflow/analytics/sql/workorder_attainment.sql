WITH plans AS (
    SELECT work_order_id, max(planned_quantity) AS planned_quantity, max(planned_end_date) AS planned_end_date
    FROM clean_orders GROUP BY ALL
),
progress AS (
    SELECT work_order_id, run_date, sum(actual_quantity) OVER (PARTITION BY work_order_id ORDER BY run_date) AS so_far
    FROM clean_runs WHERE run_date IS NOT NULL
),
measured AS (
    SELECT *, (SELECT sum(actual_quantity) FROM clean_runs r WHERE r.work_order_id = p.work_order_id) AS made,
           (SELECT min(run_date) FROM progress r WHERE r.work_order_id = p.work_order_id AND so_far >= planned_quantity)
               AS completed_date
    FROM plans p
)
SELECT work_order_id, planned_quantity, planned_end_date, coalesce(made, 0)::BIGINT AS total_actual_qty,
       total_actual_qty / planned_quantity AS attainment, completed_date,
       CASE WHEN completed_date > planned_end_date THEN 'late' WHEN completed_date IS NOT NULL THEN 'on_time'
            WHEN made IS NOT NULL THEN 'open' ELSE 'not_started' END AS status
FROM measured
