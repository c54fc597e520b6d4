SELECT plant_id, date_trunc('month', run_date)::DATE AS month,
       coalesce(sum(actual_quantity) FILTER (run_date < planned_start_date), 0)::BIGINT AS early_qty,
       coalesce(sum(actual_quantity) FILTER (run_date >= planned_start_date AND run_date <= planned_end_date), 0)
           ::BIGINT AS on_plan_qty,
       coalesce(sum(actual_quantity) FILTER (run_date > planned_end_date), 0)::BIGINT AS late_qty,
       on_plan_qty / nullif(sum(actual_quantity), 0) AS adherence
FROM clean_runs JOIN clean_orders USING (work_order_id)
WHERE plant_id IS NOT NULL AND run_date IS NOT NULL GROUP BY 1, 2
