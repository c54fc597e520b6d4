SELECT inventory_id, product_id, plant_id, quantity_on_hand, last_updated::DATE AS last_updated, dq_reason
FROM judged_stock WHERE dq_reason IS NOT NULL
