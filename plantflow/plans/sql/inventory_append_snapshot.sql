WITH latest AS (
    SELECT * FROM clean_stock WHERE last_updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant_id, product_id ORDER BY last_updated DESC, quantity_on_hand DESC) = 1
)
SELECT (SELECT max(inventory_id) FROM inventory) + row_number() OVER (ORDER BY plant_id, product_id) AS inventory_id,
       product_id, plant_id, quantity_on_hand,
       (SELECT (max(last_updated)::DATE + 1)::TIMESTAMP FROM clean_stock) AS last_updated
FROM latest
