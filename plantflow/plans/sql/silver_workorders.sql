SELECT work_order_id, product_id, plant_id, planned_quantity, planned_start_date, planned_end_date
FROM clean_orders
