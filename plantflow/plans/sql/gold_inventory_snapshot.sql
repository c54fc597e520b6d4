SELECT * FROM gold_stock
