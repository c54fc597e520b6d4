WITH restated AS (
    SELECT run_date AS date, plant_id, product_id,
           sum(actual_quantity)::BIGINT AS total_actual_qty, sum(scrap_quantity)::BIGINT AS total_scrap_qty
    FROM productionruns JOIN clean_orders_after_changes USING (work_order_id)
    WHERE actual_quantity >= 0 AND scrap_quantity >= 0 GROUP BY ALL
)
SELECT coalesce(n.date, o.date) AS date, coalesce(n.plant_id, o.plant_id) AS plant_id,
       coalesce(n.product_id, o.product_id) AS product_id,
       CASE WHEN o.total_actual_qty IS NULL THEN 'insert'
            WHEN n.total_actual_qty IS NULL THEN 'delete' ELSE 'update' END AS action,
       n.total_actual_qty, n.total_scrap_qty
FROM daily_totals o FULL JOIN restated n
  ON o.date IS NOT DISTINCT FROM n.date AND o.plant_id IS NOT DISTINCT FROM n.plant_id
 AND o.product_id IS NOT DISTINCT FROM n.product_id
WHERE o.total_actual_qty IS DISTINCT FROM n.total_actual_qty OR o.total_scrap_qty IS DISTINCT FROM n.total_scrap_qty
