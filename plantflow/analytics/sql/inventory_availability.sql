WITH latest AS (
    SELECT *, qty_on_hand > 0 AS in_stock FROM stock_levels
    QUALIFY date = max(date) OVER (PARTITION BY plant_id, product_id)
)
SELECT *, count(*) OVER product AS plants_seen, count(*) FILTER (in_stock) OVER product / plants_seen AS availability
FROM latest
WINDOW product AS (PARTITION BY product_id)
