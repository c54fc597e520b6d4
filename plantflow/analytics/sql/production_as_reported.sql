WITH closes AS (
    SELECT close_date, lead(close_date) OVER (ORDER BY close_date) AS next_close
    FROM (SELECT DISTINCT last_day(recorded_at) + 1 AS close_date FROM productionruns)
),
known_changes AS (
    SELECT * FROM closes JOIN workorder_changes ON recorded_at < close_date
    QUALIFY row_number() OVER (PARTITION BY close_date, work_order_id ORDER BY changed_at DESC, change_id DESC) = 1
),
known_orders AS (
    SELECT * FROM closes JOIN workorders ON recorded_at < close_date
    ANTI JOIN known_changes USING (close_date, work_order_id)
    UNION ALL BY NAME SELECT * FROM known_changes WHERE NOT is_deleted
),
reported AS (
    SELECT close_date, next_close, plant_id, date_trunc('month', run_date)::DATE AS month,
           sum(actual_quantity) AS actual, sum(scrap_quantity) AS scrap
    FROM productionruns r JOIN known_orders USING (work_order_id)
    WHERE r.recorded_at < close_date AND actual_quantity >= 0 AND scrap_quantity >= 0
      AND planned_quantity > 0 AND planned_end_date >= planned_start_date
    GROUP BY ALL
)
SELECT close_date, plant_id, month, sum(actual)::BIGINT AS total_actual_qty, sum(scrap)::BIGINT AS total_scrap_qty,
       sum(previous)::BIGINT AS previous_actual_qty
FROM (
    SELECT close_date, plant_id, month, actual, scrap, NULL AS previous FROM reported
    UNION ALL SELECT next_close, plant_id, month, 0, 0, actual FROM reported WHERE next_close IS NOT NULL
)
GROUP BY ALL
