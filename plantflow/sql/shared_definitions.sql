WITH
clean_orders AS (
    SELECT * FROM workorders WHERE planned_quantity > 0 AND planned_end_date >= planned_start_date
),
clean_runs AS (
    SELECT * FROM productionruns
    WHERE actual_quantity >= 0 AND scrap_quantity >= 0
      AND work_order_id IN (SELECT work_order_id FROM clean_orders)
),
clean_inspections AS (
    SELECT * FROM qualityinspections
    WHERE defect_count >= 0 AND production_run_id IN (SELECT production_run_id FROM clean_runs)
),
clean_stock AS (
    SELECT * FROM inventory
    WHERE quantity_on_hand >= 0
      AND product_id IN (SELECT product_id FROM products) AND plant_id IN (SELECT plant_id FROM plants)
),

-- Every raw row, with whether it breaks its table's first, second and third rule.
judged_orders AS (
    SELECT *, CASE WHEN first_broken THEN 'PlannedQuantity is NULL'
                   WHEN second_broken THEN 'PlannedQuantity <= 0'
                   WHEN third_broken THEN 'PlannedEndDate < PlannedStartDate' END AS dq_reason
    FROM (SELECT *, planned_quantity IS NULL AS first_broken, planned_quantity <= 0 AS second_broken,
                 planned_end_date < planned_start_date AS third_broken
          FROM workorders)
),
judged_runs AS (
    SELECT *, CASE WHEN first_broken THEN 'ActualQuantity < 0'
                   WHEN second_broken THEN 'ScrapQuantity < 0'
                   WHEN third_broken THEN 'WorkOrderID not found in silver_workorders' END AS dq_reason
    FROM (SELECT *, actual_quantity < 0 AS first_broken, scrap_quantity < 0 AS second_broken,
                 NOT EXISTS (FROM clean_orders o WHERE o.work_order_id = r.work_order_id) AS third_broken
          FROM productionruns r)
),
judged_inspections AS (
    SELECT *, CASE WHEN first_broken THEN 'DefectCount is NULL'
                   WHEN second_broken THEN 'DefectCount < 0'
                   WHEN third_broken THEN 'ProductionRunID not found in silver_productionruns' END AS dq_reason
    FROM (SELECT *, defect_count IS NULL AS first_broken, defect_count < 0 AS second_broken,
                 NOT EXISTS (FROM clean_runs r WHERE r.production_run_id = i.production_run_id) AS third_broken
          FROM qualityinspections i)
),
judged_stock AS (
    SELECT *, CASE WHEN first_broken THEN 'QuantityOnHand < 0'
                   WHEN second_broken THEN 'ProductID not found in products'
                   WHEN third_broken THEN 'PlantID not found in plants' END AS dq_reason
    FROM (SELECT *, quantity_on_hand < 0 AS first_broken,
                 NOT EXISTS (FROM products p WHERE p.product_id = s.product_id) AS second_broken,
                 NOT EXISTS (FROM plants p WHERE p.plant_id = s.plant_id) AS third_broken
          FROM inventory s)
),
rule_names (table_name, first_rule, second_rule, third_rule) AS (
    VALUES ('silver_workorders', 'PlannedQuantity_not_null', 'PlannedQuantity_positive', 'EndDate_after_StartDate'),
           ('silver_productionruns', 'ActualQuantity_nonnegative', 'ScrapQuantity_nonnegative', 'WorkOrderID_exists'),
           ('silver_qualityinspections', 'DefectCount_not_null', 'DefectCount_nonnegative', 'ProductionRunID_exists'),
           ('silver_inventory', 'QuantityOnHand_nonnegative', 'ProductID_exists', 'PlantID_exists')
),
judged_rows AS (
    SELECT 'silver_workorders' AS table_name, recorded_at, COLUMNS('_broken$'), dq_reason FROM judged_orders
    UNION ALL SELECT 'silver_productionruns', recorded_at, COLUMNS('_broken$'), dq_reason FROM judged_runs
    UNION ALL SELECT 'silver_qualityinspections', recorded_at, COLUMNS('_broken$'), dq_reason FROM judged_inspections
    UNION ALL SELECT 'silver_inventory', recorded_at, COLUMNS('_broken$'), dq_reason FROM judged_stock
),
rule_checks AS (
    SELECT table_name, recorded_at, unnest([first_rule, second_rule, third_rule]) AS rule_name,
           unnest([first_broken, second_broken, third_broken]) AS broken
    FROM rule_names LEFT JOIN judged_rows USING (table_name)
),
daily_violations AS (
    SELECT table_name, rule_name, recorded_at::DATE AS batch_date, count(*) AS batch_rows,
           count(*) FILTER (broken) AS issue_count, issue_count / batch_rows AS issue_rate
    FROM rule_checks WHERE recorded_at IS NOT NULL GROUP BY 1, 2, 3
),

production_rows AS (
    SELECT r.*, o.plant_id, o.product_id FROM clean_runs r JOIN clean_orders o USING (work_order_id)
),
quality_rows AS (
    SELECT i.*, p.plant_id, p.product_id, p.run_date,
           translate(trim(defect_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS kind
    FROM clean_inspections i JOIN production_rows p USING (production_run_id)
),
daily_totals AS (
    SELECT run_date AS date, plant_id, product_id,
           sum(actual_quantity)::BIGINT AS total_actual_qty, sum(scrap_quantity)::BIGINT AS total_scrap_qty
    FROM production_rows GROUP BY ALL
),
stock_levels AS (
    SELECT plant_id, product_id, last_updated::DATE AS date, sum(quantity_on_hand)::BIGINT AS qty_on_hand
    FROM clean_stock WHERE last_updated IS NOT NULL GROUP BY ALL
),

gold_production AS (
    SELECT run_date AS date, plant_id, plant_name, product_id, product_name, category,
           sum(actual_quantity)::BIGINT AS total_actual_qty, sum(scrap_quantity)::BIGINT AS total_scrap_qty
    FROM production_rows LEFT JOIN plants USING (plant_id) LEFT JOIN products USING (product_id) GROUP BY ALL
),
gold_quality AS (
    SELECT inspection_date AS date, plant_id, plant_name, product_id, product_name, defect_type,
           sum(defect_count)::BIGINT AS total_defects
    FROM quality_rows LEFT JOIN plants USING (plant_id) LEFT JOIN products USING (product_id) GROUP BY ALL
),
gold_stock AS (
    SELECT last_updated::DATE AS date, plant_id, plant_name, product_id, product_name, category,
           sum(quantity_on_hand)::BIGINT AS qty_on_hand
    FROM clean_stock LEFT JOIN plants USING (plant_id) LEFT JOIN products USING (product_id) GROUP BY ALL
),
gold_dates AS (
    SELECT date FROM gold_production UNION SELECT date FROM gold_quality UNION SELECT date FROM gold_stock
),
plant_dimension AS (
    SELECT DISTINCT plant_id, left(plant_name, 100) AS plant_name, left(plant_location, 100) AS plant_location
    FROM plants
),
product_dimension AS (
    SELECT DISTINCT product_id, left(product_name, 100) AS product_name, left(category, 100) AS category
    FROM products
),
production_kpis AS (
    SELECT date, year(date)::INT AS year, month(date)::INT AS month, plant_id, plant.plant_name,
           product_id, product.product_name, product.category, total_actual_qty, total_scrap_qty,
           coalesce(total_scrap_qty / nullif(total_actual_qty, 0), 0) AS scrap_rate
    FROM gold_production
    LEFT JOIN plant_dimension plant USING (plant_id) LEFT JOIN product_dimension product USING (product_id)
),

last_changes AS (
    SELECT * FROM workorder_changes
    QUALIFY row_number() OVER (PARTITION BY work_order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
clean_orders_after_changes AS (
    SELECT * FROM (
        SELECT * FROM workorders ANTI JOIN last_changes USING (work_order_id)
        UNION ALL BY NAME SELECT * FROM last_changes WHERE NOT is_deleted
    )
    WHERE planned_quantity > 0 AND planned_end_date >= planned_start_date
)
