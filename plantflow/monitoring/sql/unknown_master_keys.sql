WITH orders AS (
    SELECT *, (SELECT sum(actual_quantity) FROM clean_runs r WHERE r.work_order_id = o.work_order_id) AS made
    FROM clean_orders o
)
SELECT 'product' AS dimension, product_id AS missing_id, count(*) AS order_rows,
       coalesce(sum(made), 0)::BIGINT AS total_actual_qty
FROM orders ANTI JOIN products USING (product_id) GROUP BY product_id
UNION ALL
SELECT 'plant', plant_id, count(*), coalesce(sum(made), 0)::BIGINT
FROM orders ANTI JOIN plants USING (plant_id) GROUP BY plant_id
