SELECT date, plant_id, product_id, left(defect_type, 100) AS defect_type, total_defects FROM gold_quality
