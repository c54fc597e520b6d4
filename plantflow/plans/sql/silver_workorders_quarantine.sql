SELECT work_order_id, product_id, plant_id, planned_quantity, planned_start_date, planned_end_date, dq_reason
FROM judged_orders WHERE dq_reason IS NOT NULL
