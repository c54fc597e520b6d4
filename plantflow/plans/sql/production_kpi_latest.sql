SELECT * FROM production_kpis
ORDER BY date DESC NULLS LAST, plant_id, product_id, plant_name, product_name, category,
         total_actual_qty, total_scrap_qty
LIMIT 10
