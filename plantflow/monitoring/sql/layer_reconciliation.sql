WITH totals (measure, bronze, silver, gold) AS (
    SELECT 'actual_quantity', sum(actual_quantity), (SELECT sum(actual_quantity) FROM clean_runs),
           (SELECT sum(total_actual_qty) FROM gold_production) FROM productionruns
    UNION ALL
    SELECT 'scrap_quantity', sum(scrap_quantity), (SELECT sum(scrap_quantity) FROM clean_runs),
           (SELECT sum(total_scrap_qty) FROM gold_production) FROM productionruns
    UNION ALL
    SELECT 'defect_count', sum(defect_count), (SELECT sum(defect_count) FROM clean_inspections),
           (SELECT sum(total_defects) FROM gold_quality) FROM qualityinspections
    UNION ALL
    SELECT 'quantity_on_hand', sum(quantity_on_hand), (SELECT sum(quantity_on_hand) FROM clean_stock),
           (SELECT sum(qty_on_hand) FROM gold_stock) FROM inventory
)
SELECT measure, coalesce(bronze, 0)::BIGINT AS bronze_total, coalesce(silver, 0)::BIGINT AS silver_total,
       coalesce(gold, 0)::BIGINT AS gold_total, gold_total - silver_total AS inflation
FROM totals
