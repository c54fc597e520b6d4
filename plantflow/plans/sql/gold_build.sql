SELECT (SELECT count(*) FROM gold_production) AS gold_production_rows,
       (SELECT count(*) FROM gold_quality) AS gold_quality_rows,
       (SELECT count(*) FROM gold_stock) AS gold_inventory_rows
