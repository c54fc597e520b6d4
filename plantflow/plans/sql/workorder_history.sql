WITH effective AS (
    SELECT *, (is_deleted, product_id, plant_id, planned_quantity, planned_start_date, planned_end_date) AS state
    FROM workorder_changes
    QUALIFY row_number() OVER (PARTITION BY work_order_id, changed_at ORDER BY change_id DESC) = 1
),
altering AS (
    SELECT * FROM effective
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY work_order_id ORDER BY changed_at)
)
SELECT work_order_id, product_id, plant_id, planned_quantity, planned_start_date, planned_end_date,
       changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY work_order_id ORDER BY changed_at) AS valid_to
FROM altering
QUALIFY NOT is_deleted
