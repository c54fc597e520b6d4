WITH scrap AS (
    SELECT plant_id, product_id, sum(scrap_quantity)::BIGINT AS total_scrap_qty
    FROM production_rows WHERE plant_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
)
SELECT plant_id,
       (row_number() OVER (PARTITION BY plant_id ORDER BY total_scrap_qty DESC, product_id))::INT AS scrap_rank,
       product_id, total_scrap_qty,
       coalesce(total_scrap_qty / nullif(sum(total_scrap_qty) OVER (PARTITION BY plant_id), 0), 0) AS plant_share
FROM scrap
QUALIFY scrap_rank <= 5
