WITH named AS (
    SELECT *, date_trunc('month', run_date)::DATE AS month
    FROM production_rows LEFT JOIN plants USING (plant_id) LEFT JOIN products USING (product_id)
)
SELECT (grouping(plant_name) + grouping(category) + grouping(month))::INT AS rollup_level, plant_name, category, month,
       sum(actual_quantity)::BIGINT AS total_actual_qty, sum(scrap_quantity)::BIGINT AS total_scrap_qty,
       coalesce(total_scrap_qty / nullif(total_actual_qty, 0), 0) AS scrap_rate
FROM named GROUP BY ROLLUP (plant_name, category, month) HAVING count(*) > 0
