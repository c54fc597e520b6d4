SELECT date, plant_id, product_id, qty_on_hand FROM gold_stock
