SELECT date, plant_id, product_id, total_actual_qty, total_scrap_qty FROM gold_production
