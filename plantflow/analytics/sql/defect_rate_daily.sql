WITH events (date, plant_id, product_id, made, found) AS (
    SELECT run_date, plant_id, product_id, actual_quantity, 0 FROM production_rows
    UNION ALL SELECT inspection_date, plant_id, product_id, NULL, defect_count FROM quality_rows
)
SELECT date, plant_id, product_id, sum(made)::BIGINT AS total_actual_qty, sum(found)::BIGINT AS total_defects,
       CASE WHEN total_actual_qty = 0 THEN 0 ELSE total_defects / total_actual_qty END AS defect_rate
FROM events GROUP BY date, plant_id, product_id
