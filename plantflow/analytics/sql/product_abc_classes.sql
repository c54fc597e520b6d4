WITH made AS (
    SELECT plant_id, product_id, sum(actual_quantity)::BIGINT AS total_actual_qty
    FROM production_rows WHERE plant_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL HAVING total_actual_qty > 0
),
ranked AS (
    SELECT *, sum(total_actual_qty) OVER (PARTITION BY plant_id ORDER BY total_actual_qty DESC, product_id) AS so_far,
           sum(total_actual_qty) OVER (PARTITION BY plant_id) AS in_all
    FROM made
)
SELECT plant_id, product_id, total_actual_qty, so_far / in_all AS cumulative_share,
       CASE WHEN 100 * (so_far - total_actual_qty) < 80 * in_all THEN 'A'
            WHEN 100 * (so_far - total_actual_qty) < 95 * in_all THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
